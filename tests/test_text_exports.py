"""Text exports bring every value back as it was; absent columns take their declared defaults."""

from __future__ import annotations

import datetime as dt
import gzip
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import types as T

from payaudit.contract import BY_STORED, TABLES
from payaudit.sources.text_exports import load_text_exports, read_text_export, write_text_export

# Made-up values that text formats tend to change.
TEXTS = ["", " outer blanks ", "007", "two\nlines\r\nand\rmore", 'a "quote", a comma', "back\\slash \\N", "null",
         "Nguy\u1ec5n", "Nguye\u0302\u0303n", " \t\x00", None]


def _value(dtype: T.DataType, text: str | None, number: int):
    if text is None:
        return None
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DecimalType):
        return Decimal("9999999999999.90") - number
    if isinstance(dtype, T.TimestampNTZType):
        return dt.datetime(2024, 3, 31, 2, 30, 0, 100_001 * number)
    if isinstance(dtype, T.DateType):
        return dt.date(1899, 12, 31)
    if isinstance(dtype, T.BooleanType):
        return number % 2 == 0
    return number


@pytest.mark.parametrize("table", TABLES, ids=lambda t: t.stored)
def test_round_trip(spark, scratch_dir, table):
    rows = [tuple(_value(c.dtype, text, i) for c in table.columns) for i, text in enumerate(TEXTS)]
    rows.append(rows[0])
    write_text_export(spark.createDataFrame(rows, table.schema), f"{scratch_dir}/export")
    loaded = load_text_exports(spark, {table.stored: [f"{scratch_dir}/export"]}, f"{scratch_dir}/out")[table.stored]
    assert loaded.schema == table.schema
    assert Counter(map(tuple, loaded.collect())) == Counter(rows)


def test_older_export_takes_defaults(spark, scratch_dir):
    table = BY_STORED["bank_account"]
    row = {c.name: None for c in table.columns}
    newer = spark.createDataFrame([tuple((row | {"AccountID": 2}).values())], table.schema)
    older = spark.createDataFrame([tuple((row | {"AccountID": 1}).values())], table.schema).drop("Balance")
    write_text_export(newer, f"{scratch_dir}/newer")
    write_text_export(older, f"{scratch_dir}/older")
    loaded = load_text_exports(spark, {"bank_account": [f"{scratch_dir}/older", f"{scratch_dir}/newer"]},
                               f"{scratch_dir}/out")["bank_account"]
    assert {r.AccountID: r.Balance for r in loaded.collect()} == {1: Decimal("0.00"), 2: None}


def test_empty_export_and_unreadable_line(spark, scratch_dir):
    table = BY_STORED["merchant"]
    write_text_export(spark.createDataFrame([], table.schema), f"{scratch_dir}/empty")
    assert read_text_export(spark, f"{scratch_dir}/empty", table).collect() == []
    spark.createDataFrame([('{"MerchantID": 1}',), ('{"MerchantID": ',)], "value string").coalesce(1).write.text(f"{scratch_dir}/cut")
    with pytest.raises(Exception, match="MALFORMED|alformed"):
        read_text_export(spark, f"{scratch_dir}/cut", table).collect()


def test_exports_are_compressed_files_of_limited_length(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("payaudit.sources.text_exports.ROWS_PER_FILE", 100)
    write_text_export(spark.range(250).coalesce(1), f"{scratch_dir}/export")
    files = [p.read_bytes() for p in Path(f"{scratch_dir}/export").glob("part-*")]
    assert sorted(len(gzip.decompress(f).splitlines()) for f in files) == [50, 100, 100]
