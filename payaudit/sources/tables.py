"""Reading the eight banking tables with their declared types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payaudit.contract import BY_STORED, TABLES, Table


def table_path(path: str, table: Table | str) -> str:
    stored = table.stored if isinstance(table, Table) else table
    return f"{path.rstrip('/')}/{stored}.parquet"


def read_table(spark: SparkSession, path: str, table: Table | str, declared: bool = False) -> DataFrame:
    """The table as stored (schema from the files), or read directly with its declared schema.

    Reading with the declared schema matches columns by name. A column that the files lack takes its
    declared default (NULL when it has none); a stored NULL stays NULL.
    """
    t = BY_STORED[table] if isinstance(table, str) else table
    files = table_path(path, t)
    if not declared:
        return spark.read.parquet(files)
    rows = spark.read.schema(t.schema).parquet(files)
    defaults = {c.name: F.lit(c.default).cast(c.dtype) for c in t.columns if c.default is not None}
    if defaults:
        stored = spark.read.parquet(files).columns
        rows = rows.withColumns({name: value for name, value in defaults.items() if name not in stored})
    return rows


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Give a table its declared column order and types.

    A column absent from the input takes its declared default (NULL when it has none); an explicit
    NULL stays NULL. Values that cannot take the declared type become NULL, so that a bad cast never
    stops a quality run; the width check looks at the stored values before this step.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if [(n, t) for n, t in types.items()] == [(c.name, c.dtype) for c in table.columns]:
        return df
    cols = []
    for c in table.columns:
        if c.name in types:
            src = F.col(c.name)
            cols.append((src if types[c.name] == c.dtype else src.try_cast(c.dtype)).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
    return df.select(*cols)


def load_tables(spark: SparkSession, path: str, names: Iterable[str] | None = None,
                declared: bool = True) -> dict[str, DataFrame]:
    """Read the named tables (all eight by default) from Parquet files under `path`.

    With `declared`, every table is read with the contract's schema (no inference from the files);
    otherwise as stored, which is what the width rule needs to judge values before conversion.
    """
    wanted = list(names) if names is not None else [t.stored for t in TABLES]
    return {name: read_table(spark, path, BY_STORED[name], declared=declared) for name in wanted}


def conform_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: conform(df, BY_STORED[name]) for name, df in tables.items()}
