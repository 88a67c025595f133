"""Structured Streaming jobs over the payment feed.

Payment files arrive in a folder and are read in file order with the declared schema; the other
seven tables are static. The row-level rules reuse the batch functions unchanged (a stream-static
join per micro-batch). Every job writes through a checkpoint, so a stopped job resumes where it
left off: file sinks and batch-keyed writes make each micro-batch land exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from payaudit import contract as C
from payaudit.functions import exprs as X
from payaudit.operators import audit as A
from payaudit.operators import checks as Q
from payaudit.operators.joins import left_join_nonnull, sent_if_few
from payaudit.plans import payments as P
from payaudit.plans import reports as R
from payaudit.sources.sinks import KeyedTable, path_exists
from payaudit.sources.workspace import shared_dir

def payment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment files under `source` (a folder or a glob), as a stream with the declared schema."""
    reader = spark.readStream.schema(C.PAYMENT.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def flag_high_value(stream: DataFrame, auth_log: DataFrame, out: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append every arriving payment row that breaks the high-value rule to the table at `out`."""
    rows = A.high_value_without_auth({"payment": stream, "auth_log": auth_log})
    return _run(rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                .outputMode("append"), available_now)


def flag_unverified_devices(stream: DataFrame, device: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append every arriving payment row made from a Suspicious or Blocked device to `out`."""
    rows = A.unverified_device_usage({"payment": stream, "device": device})
    return _run(rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                .outputMode("append"), available_now)


def _batch_writer(path: str):
    """foreachBatch target writing each micro-batch into its own batch_id partition.

    A micro-batch replayed after a failure overwrites its own partition, so it is never counted
    twice.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return write


def count_audit_rows(stream: DataFrame, tables: Mapping[str, DataFrame], out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Per micro-batch, count rows of the high-value and device rules into batch partitions at `out`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        static = {**tables, "payment": batch}
        counts = R.audit_counts(static).filter(F.col("Ordinal") < 3)
        _batch_writer(out)(counts, batch_id)
    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def audit_counts_so_far(spark: SparkSession, out: str) -> DataFrame:
    """The running audit summary: Check, Status, Details, Violations, from the per-batch counts."""
    counts = (spark.read.parquet(out).groupBy("Ordinal", "Check").agg(F.sum("Violations").cast("long").alias("Violations")))
    n = F.col("Violations")
    return (counts.coalesce(1).sortWithinPartitions("Ordinal")
            .select("Check", F.when(n > 0, "FAIL").otherwise("PASS").alias("Status"),
                    R.audit_details(F.col("Check"), n).alias("Details"), n))


def count_payment_rules(stream: DataFrame, tables: Mapping[str, DataFrame], out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Per micro-batch, count the 18 row and reference rules and the rows per TransactionID.

    Counts are additive across batches; the key rule needs rows per key over the whole stream, so
    each batch also records its per-key row counts, which the reader sums.
    """
    rules = P.payment_rules()
    shared_dir(stream.sparkSession)
    # Parent keys are made distinct once, not in every micro-batch.
    parents = {parent: tables[parent].select(key).filter(F.col(key).isNotNull()).distinct().checkpoint()
               for _, parent, key in P.PAYMENT_FOREIGN_KEYS}

    def write(batch: DataFrame, batch_id: int) -> None:
        static = {**parents, "payment": batch}
        counts = Q.count_violations(static, rules[:-1]).select(
            "Ordinal", "Table", "Column", "Check", "Violations", F.lit(None).cast("long").alias("key"))
        keys = (batch.groupBy(F.col("TransactionID").alias("key")).agg(F.count(F.lit(1)).alias("Violations"))
                .select(F.lit(len(rules)).alias("Ordinal"), F.lit(C.PAYMENT.source).alias("Table"),
                        F.lit("TransactionID").alias("Column"), F.lit("Primary Key Check").alias("Check"),
                        "Violations", "key"))
        _batch_writer(out)(counts.unionByName(keys), batch_id)
    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def payment_rule_counts_so_far(spark: SparkSession, out: str) -> DataFrame:
    """Running counters of the 19 payment rules. Columns: Table, Column, Check, Status, Violations."""
    parts = spark.read.parquet(out)
    additive = (parts.filter(F.col("key").isNull() & (F.col("Check") != "Primary Key Check"))
                .groupBy("Ordinal", "Table", "Column", "Check").agg(F.sum("Violations").alias("Violations")))
    per_key = (parts.filter(F.col("Check") == "Primary Key Check")
               .groupBy("Ordinal", "Table", "Column", "Check", "key").agg(F.sum("Violations").alias("rows"))
               .groupBy("Ordinal", "Table", "Column", "Check")
               .agg(F.sum(F.when((F.col("rows") > 1) | F.col("key").isNull(), F.col("rows")).otherwise(0))
                    .alias("Violations")))
    n = F.col("Violations").cast("long")
    return (additive.unionByName(per_key).coalesce(1).sortWithinPartitions("Ordinal")
            .select("Table", "Column", "Check", F.when(n > 0, "FAIL").otherwise("PASS").alias("Status"),
                    n.alias("Violations")))


def daily_limit_windows(stream: DataFrame, tables: Mapping[str, DataFrame], out: str, checkpoint: str,
                        limit=C.DAILY_LIMIT, available_now: bool = True) -> StreamingQuery:
    """Keep the table of 24-hour windows over the limit up to date as payments arrive; `daily_limit_breaches` reads it.

    Payments join their account's owner and their log (copies of a log once). Each micro-batch adds its
    sums per customer and hour, then works out the windows of the customers that it touched, and of no
    others. Sums don't depend on the order of arrival, so a payment counts however late it comes or far
    ahead it is dated. A micro-batch that is repeated after a failure replaces what it wrote before.
    """
    shared_dir(stream.sparkSession)
    logs = A.distinct_logs(tables["auth_log"], ["AuthType"]).checkpoint()

    def write(batch: DataFrame, batch_id: int) -> None:
        dated = (batch.filter(F.col("TransactionDate").isNotNull())
                 .select("AccountID", "Amount", "AuthLogID", X.hour_of("TransactionDate").alias("Hour")))
        per_account = A.account_totals(left_join_nonnull(dated, logs, "AuthLogID", ["AuthType"]), ["Hour"])
        hours = (A.payments_with_owner(tables, per_account).filter(F.col("CustomerID").isNotNull())
                 .groupBy("CustomerID", "Hour").agg(F.sum("amount").cast("decimal(25,2)").alias("amount"), F.sum("strong").alias("strong")))
        _batch_writer(f"{out}/hours")(hours, batch_id)
        so_far = batch.sparkSession.read.schema(_HOURS).parquet(f"{out}/hours").filter(F.col("batch_id") <= batch_id)
        touched = so_far.filter(F.col("batch_id") == batch_id).select("CustomerID").distinct()
        windows = (_windows_over(so_far.join(touched, "CustomerID", "left_semi"), limit)
                   .groupBy("CustomerID").agg(F.collect_list(F.struct("WindowStart", "TotalAmount", "Hours")).alias("Windows")))
        # A customer without such windows any more gets a row too, which replaces the earlier one.
        _window_table(batch.sparkSession, out).merge(touched.join(windows, "CustomerID", "left"), batch_id)
    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


_HOURS = "CustomerID long, Hour timestamp_ntz, amount decimal(25,2), strong long, batch_id long"
# Windows from consecutive hours with one total are kept together: the first one's start, and their number as Hours.
_WINDOWS = "CustomerID long, Windows array<struct<WindowStart:timestamp_ntz,TotalAmount:decimal(25,2),Hours:int>>"


def _window_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/windows", "CustomerID", StructType.fromDDL(_WINDOWS))


def _windows_over(hours: DataFrame, limit) -> DataFrame:
    """The 24-hour windows, one from every whole hour, that are over the limit with no strong authentication.

    As the start moves on, a window's sums change only where an hour comes in, 23 hours ahead, or has gone out.
    Between two such changes all windows are alike and give one row, with their number as Hours.
    """
    at = lambda shift, sign: F.struct(F.timestamp_add("HOUR", F.lit(shift), F.col("Hour")).alias("WindowStart"), (sign * F.col("amount")).alias("amount"),
                                      (sign * F.col("strong")).alias("strong"), F.when(F.col("amount").isNotNull(), sign).alias("known"))
    changes = hours.select("CustomerID", F.inline(F.array(at(-23, F.lit(1)), at(1, F.lit(-1)))))
    by_start = Window.partitionBy("CustomerID").orderBy("WindowStart")
    # Changes at one start have equal sums, and only the last of them is followed by a later start.
    return (changes.select("CustomerID", "WindowStart", *[F.sum(c).over(by_start).alias(c) for c in ("amount", "strong", "known")],
                           F.timestamp_diff("HOUR", "WindowStart", F.lead("WindowStart").over(by_start)).cast("int").alias("Hours"))
            .filter((F.col("amount") > A.money(limit)) & (F.col("strong") == 0) & (F.col("known") > 0) & (F.col("Hours") > 0))
            .select("CustomerID", "WindowStart", F.col("amount").cast("decimal(25,2)").alias("TotalAmount"), "Hours"))


def daily_limit_breaches(spark: SparkSession, out: str) -> DataFrame:
    """The stored windows as of the last micro-batch. Columns: WindowStart, CustomerID, TotalAmount."""
    # Tables written before Hours was kept hold every window by itself.
    later = F.explode(F.sequence(F.lit(0), F.coalesce("Hours", F.lit(1)) - 1)).alias("later")
    return (_window_table(spark, out).snapshot().select("CustomerID", F.inline("Windows")).select("*", later)
            .select(F.timestamp_add("HOUR", F.col("later"), F.col("WindowStart")).alias("WindowStart"), "CustomerID", "TotalAmount"))


def ingest_payments(stream: DataFrame, tables: Mapping[str, DataFrame], valid_out: str, quarantine_out: str,
                    checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Quarantine invalid payments with their reasons and append valid ones once per TransactionID.

    Each micro-batch is judged as a whole, references against the static parent tables. The valid table itself
    tells which payments were accepted before. So a later copy is dropped however late it arrives, a micro-batch
    that is repeated after a failure adds only what is missing, and no keys are kept in memory. The quarantine
    holds the number of the micro-batch with each row, as `batch_id`.
    """
    spark = stream.sparkSession
    for out in (valid_out, quarantine_out):
        if path_exists(spark, f"{out}/_spark_metadata"):
            raise ValueError(f"{out} was written by an earlier version, whose readers would miss new payments; ingest into a new folder")

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = P.with_reasons(batch, tables)
        _batch_writer(quarantine_out)(judged.filter(F.size("Reasons") > 0), batch_id)
        valid = judged.filter(F.size("Reasons") == 0).drop("Reasons").dropDuplicates(["TransactionID"])
        if path_exists(spark, valid_out):
            arrived = sent_if_few(batch.select(F.col("TransactionID").alias("arrived")).distinct())
            accepted = spark.read.schema("TransactionID long").parquet(valid_out).toDF("accepted")
            again = sent_if_few(accepted.join(arrived, F.col("accepted").eqNullSafe(F.col("arrived")), "left_semi"))
            valid = valid.join(again, F.col("TransactionID").eqNullSafe(F.col("accepted")), "left_anti")
        valid.write.mode("append").parquet(valid_out)
    return [_run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)]


def daily_spend_watermarked(stream: DataFrame, tables: Mapping[str, DataFrame], out: str, checkpoint: str,
                            lateness: str = "6 hours", available_now: bool = True) -> StreamingQuery:
    """Per customer and calendar day spending, appended once the watermark passes the day.

    Rows later than `lateness` behind the newest payment are dropped; each finished day is written
    once. Columns: CustomerID, Day, Payments, TotalAmount.
    """
    owned = A.payments_with_owner(tables, stream.select("AccountID", "Amount", "TransactionDate"))
    days = (owned.withColumn("event", X.event_time("TransactionDate")).withWatermark("event", lateness)
            .groupBy(F.window("event", "1 day"), "CustomerID")
            .agg(F.count(F.lit(1)).alias("Payments"), F.sum("Amount").alias("TotalAmount"))
            .select("CustomerID", F.to_date(X.wall_clock("window.start")).alias("Day"), "Payments", "TotalAmount"))
    return _run(days.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                .outputMode("append"), available_now)
