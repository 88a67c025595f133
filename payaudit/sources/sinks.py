"""Writing reports and tables: one-file CSV reports, batch-partitioned appends and keyed merges."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _beside(path: str, what: str) -> str:
    """A fresh hidden folder name beside `path`, on the same store."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_{name}-{what}-{uuid.uuid4().hex}" if parent else f"_{name}-{what}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def _put_in_place(spark: SparkSession, written: str, path: str) -> None:
    """Rename the finished folder `written` to `path`; an earlier folder there is renamed, never deleted."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    target = hadoop_path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(target) and not store.rename(target, hadoop_path(_beside(path, "replaced"))):
        raise OSError(f"cannot move the earlier {path} aside")
    if not store.rename(hadoop_path(written), target):
        raise OSError(f"cannot move {written} to {path}")


def replace_table(df: DataFrame, path: str) -> None:
    """Write `df` as the table at `path`, in the place of any earlier one.

    The rows are written in full beside the old table before the two swap, so `df` may read the table
    that it replaces. The old table stays beside the new one, in a hidden folder named `replaced`.
    """
    written = _beside(path, "new")
    df.write.parquet(written)
    _put_in_place(df.sparkSession, written, path)


def write_report(report: DataFrame, path: str, order_by: str = "Ordinal") -> None:
    """Write a small report as a single CSV file with a header, replacing any previous report.

    Reports hold one row per rule, so gathering them into one file is bounded by the rule count.
    """
    written = _beside(path, "new")
    (report.coalesce(1).sortWithinPartitions(order_by)
     .write.option("header", True).option("escape", '"').csv(written))
    _put_in_place(report.sparkSession, written, path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


def _by_partition(df: DataFrame, column: str) -> DataFrame:
    """Rows of one partition value together, so that each value has few files; large ones are split by size."""
    return df.hint("rebalance", F.col(column))


def write_batches(df: DataFrame, path: str, batch_column: str) -> None:
    """Write rows into a table partitioned by `batch_column`, replacing only the batches present.

    Dynamic partition overwrite makes a retried batch replace its earlier copy instead of adding
    to it, while every other batch stays untouched.
    """
    (_by_partition(df, batch_column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_column).parquet(path))


def append_batch(df: DataFrame, target: str, batch_id: str) -> None:
    """Append one batch of rows to the table at `target`, tagged and partitioned by `batch_id`.

    Retrying the same batch replaces its partition, so a retry never adds duplicates.
    """
    write_batches(df.withColumn("batch_id", F.lit(str(batch_id))), target, "batch_id")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new table; `path` must not hold one yet."""
    if partition_by:
        _by_partition(df, partition_by).write.partitionBy(partition_by).parquet(path)
    else:
        df.write.parquet(path)


class KeyedTable:
    """A table keyed by one column, kept as a change log of merged batches under one folder.

    Each merge writes only its batch (one row per key) into its own partition, numbered by the
    batch's place in the merge order; writing the same batch again replaces that partition, so a
    repeated merge changes nothing. Reading takes, for every key, its row from the latest batch
    holding it: one aggregation by key, however many batches were merged.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema):
        self.spark, self.path, self.key, self.schema = spark, path.rstrip("/"), key, schema

    def merge(self, batch: DataFrame, sequence: int) -> None:
        """Upsert one batch; `sequence` orders batches (later ones win)."""
        self.merge_batches(batch.withColumn("_batch", F.lit(int(sequence))), "_batch")

    def merge_batches(self, rows: DataFrame, sequence_column: str) -> None:
        """Upsert several batches at once; `sequence_column` (a long) names each row's batch."""
        names = [f.name for f in self.schema.fields]
        log = (rows.select(*names, F.col(sequence_column).cast("long").alias("_batch"))
               .dropDuplicates([self.key, "_batch"]))
        write_batches(log, self.path, "_batch")

    def snapshot(self) -> DataFrame:
        names = [f.name for f in self.schema.fields]
        with_batch = T.StructType(list(self.schema.fields) + [T.StructField("_batch", T.LongType())])
        try:
            log = self.spark.read.schema(with_batch).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        latest = (log.groupBy(self.key)
                  .agg(F.max_by(F.struct(*[c for c in names if c != self.key]), "_batch").alias("_row")))
        return latest.select(*[F.col(self.key) if c == self.key else F.col(f"_row.{c}").alias(c) for c in names])


def day_batches(df: DataFrame, column: str = "TransactionDate", name: str = "BatchDate") -> DataFrame:
    return df.withColumn(name, F.to_date(F.col(column)))
