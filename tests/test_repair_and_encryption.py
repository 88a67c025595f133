"""Repairs on hand-worked rows and whole tables; encryption as an exact round trip. Rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit import jobs
from payaudit.operators import encryption as EN
from payaudit.sources.tables import load_tables
from tests.compare import spark_rows

SECRET = "correct horse battery staple"


def _table(spark, table, rows):
    """Rows given by some of their columns; the others are NULL."""
    data = spark.createDataFrame([tuple(str(r[c]) if r.get(c) is not None else None for c in table.names) for r in rows],
                                 ", ".join(f"`{c}` string" for c in table.names))
    return data.select(*[F.col(c.name).cast(c.dtype) for c in table.columns])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repairing_repaired_tables_changes_nothing(spark, data_dir, scratch_dir, folder):
    changes = jobs.repair_tables(spark, f"{data_dir}/{folder}", f"{scratch_dir}/once")
    assert changes.count() == changes.select("Table", "Key", "Column").distinct().count() > 0
    assert jobs.repair_tables(spark, f"{scratch_dir}/once", f"{scratch_dir}/twice").isEmpty()
    for t in C.TABLES:
        keys = spark.read.parquet(f"{scratch_dir}/once/{t.stored}.parquet").select(t.key)
        assert keys.count() == keys.distinct().count() == spark.read.parquet(f"{data_dir}/{folder}/{t.stored}.parquet").select(t.key).distinct().count()


def test_encrypted_tables_come_back_exactly(spark, data_dir, scratch_dir, monkeypatch):
    monkeypatch.setenv("PAYAUDIT_SECRET", SECRET)
    folder = f"{data_dir}/odd"
    values = jobs.encrypt_sensitive_columns(spark, folder, f"{scratch_dir}/one").toPandas()
    assert values["Encrypted"].str.len().max() <= 255 and not values.duplicated(["Table", "Column", "Key"]).any()
    again = jobs.encrypt_sensitive_columns(spark, folder, f"{scratch_dir}/two").toPandas()
    assert set(values.itertuples(index=False, name=None)) == set(again.itertuples(index=False, name=None))
    stored, cipher = load_tables(spark, folder, EN.SENSITIVE), EN.Cipher(spark, SECRET)
    for name, back in EN.restored_tables(load_tables(spark, f"{scratch_dir}/one", EN.SENSITIVE), cipher).items():
        assert spark_rows(back) == spark_rows(stored[name])
    plain = {(C.BY_STORED[n].source, c, r[C.BY_STORED[n].key]): r[c] for n, cs in EN.SENSITIVE.items() for r in stored[n].collect() for c in cs if r[c] is not None}
    hidden = {tuple(r[:3][i] for i in (0, 1, 2)): r[3] for r in values[["Table", "Column", "Key", "Encrypted"]].itertuples(index=False, name=None)}
    assert set(plain) == set(hidden)
    for column in ("CCCD_Passport", "AccountNumber", "CardNumber"):
        pairs = {(v, hidden[k]) for k, v in plain.items() if k[1] == column}
        assert len(pairs) == len({v for v, _ in pairs}) == len({e for _, e in pairs})
    others = [e for k, e in hidden.items() if k[1] in ("CVV", "OTPCode", "BiometricData")]
    assert len(others) == len(set(others))


def test_another_secret_gives_other_texts_and_none_stands_in_the_plan(spark):
    table = {n: _table(spark, C.BY_STORED[n], [{C.BY_STORED[n].key: 1} | {c: "9" * 64 for c in cs}]) for n, cs in EN.SENSITIVE.items()}
    texts = [spark_rows(EN.encrypted_values(EN.encrypted_tables(table, EN.Cipher(spark, s)))) for s in (SECRET, SECRET, "another")]
    assert texts[0] == texts[1] and not texts[0] & texts[2]
    rows = EN.encrypted_tables(table, EN.Cipher(spark, SECRET))["card"]
    rows.collect()
    import hmac
    key = hmac.digest(SECRET.encode(), b"encryption", "sha256")
    shown = rows._jdf.queryExecution().toString()
    assert not any(text.lower() in shown.lower() for text in (SECRET, key.hex(), str(list(key))[1:40]))
