"""Text exports of the banking tables: JSON lines, one row a line.

Line breaks inside values are escaped, and an empty string differs from NULL, which CSV can't promise.
Exports are compressed, as every line repeats the column names. A compressed file is read by one task, so
large exports are written as several files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit.contract import BY_STORED, Table
from payaudit.operators.joins import union_all
from payaudit.sources.tables import conform, load_tables, table_path

ROWS_PER_FILE = 1_000_000


def write_text_export(df: DataFrame, folder: str) -> None:
    """Write every row with all its columns, NULLs included, and timestamps to the microsecond."""
    (df.write.option("ignoreNullFields", False).option("compression", "gzip").option("maxRecordsPerFile", ROWS_PER_FILE)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(folder))


def read_text_export(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """One export with the table's declared columns and types.

    Every line names all columns of its export, so one line tells which columns an older export lacks.
    Those take their declared defaults; a NULL in the export stays NULL. A line that can't be read stops
    the load.
    """
    line = spark.read.text(folder).select(F.json_object_keys("value")).first()
    exported = [c for c in table.schema.fields if line is None or c.name in line[0]]
    rows = spark.read.schema(type(table.schema)(exported)).option("mode", "FAILFAST").json(folder)
    return conform(rows, table)


def load_text_exports(spark: SparkSession, exports: Mapping[str, Iterable[str]], target: str) -> dict[str, DataFrame]:
    """Load each table from all its export folders into a Parquet table under `target`, and read it back."""
    for name, folders in exports.items():
        rows = union_all([read_text_export(spark, folder, BY_STORED[name]) for folder in folders])
        rows.write.parquet(table_path(target, name))
    return load_tables(spark, target, exports)
