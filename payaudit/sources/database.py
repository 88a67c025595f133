"""Reading the eight tables from the bank's relational database over JDBC, in parallel by key range.

Each table is split on its integer key into `partitions` ranges between the key's smallest and
largest value (asked of the database first), and each range is read by its own task. Rows come
back conformed to the declared types.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from payaudit.contract import BY_STORED, TABLES
from payaudit.sources.tables import conform

# Source table names in the bank's database, by stored name.
DATABASE_TABLES = {t.stored: t.source for t in TABLES}


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """Smallest and largest key of a database table (0, 0 when it is empty)."""
    bounds = (spark.read.format("jdbc").options(url=url, **properties)
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").load().first())
    lo, hi = bounds[0], bounds[1]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_database_table(spark: SparkSession, url: str, stored: str, properties: Mapping[str, str],
                        partitions: int = 64, fetch_size: int = 10000) -> DataFrame:
    """One table read in `partitions` key ranges; rows with a NULL key land in the first range."""
    table = BY_STORED[stored]
    name = DATABASE_TABLES[stored]
    lo, hi = key_bounds(spark, url, name, table.key, properties)
    df = (spark.read.format("jdbc").options(url=url, **properties)
          .option("dbtable", name).option("fetchsize", fetch_size)
          .option("partitionColumn", table.key).option("lowerBound", lo).option("upperBound", hi + 1)
          .option("numPartitions", max(1, min(partitions, hi - lo + 1)))
          .load())
    return conform(df, table)


def load_tables_from_database(spark: SparkSession, url: str, properties: Mapping[str, str],
                              names: Iterable[str] | None = None, partitions: int = 64) -> dict[str, DataFrame]:
    """The named tables (all eight by default) from a JDBC database, with declared types."""
    wanted = list(names) if names is not None else [t.stored for t in TABLES]
    return {name: read_database_table(spark, url, name, properties, partitions) for name in wanted}
