"""Loading customers as whole units: a customer with their accounts, cards and devices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.operators.joins import union_all

UNIT_TABLES = (C.CUSTOMER, C.ACCOUNT, C.CARD, C.DEVICE)


def _errors(table: C.Table) -> Column:
    """A message for every listed column of the row whose value is missing or not exactly in its list."""
    messages = [F.when(~F.coalesce(F.col(c.name).isin(*c.allowed), F.lit(False)),
                       F.concat(F.lit(f"Invalid {table.source}.{c.name}: "), F.coalesce(F.col(c.name), F.lit("None")),
                                F.lit(f". Must be one of {list(c.allowed)}")))
                for c in table.columns if c.allowed]
    return F.array_compact(F.array(*messages))


def customer_rows(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of the four tables that belong to an existing customer, with that customer as `unit`."""
    customers = tables["bank_customer"].select(F.col("CustomerID").alias("unit")).filter("unit IS NOT NULL").distinct()
    accounts = (tables["bank_account"].select("AccountID", F.col("CustomerID").alias("unit"))
                .filter("AccountID IS NOT NULL").dropDuplicates(["AccountID"]))
    owned = {t.stored: tables[t.stored].withColumn("unit", F.col("CustomerID")) for t in UNIT_TABLES if t is not C.CARD}
    owned["card"] = tables["card"].join(accounts, "AccountID").select(*tables["card"].columns, "unit")
    return {name: rows.join(customers, "unit", "left_semi") for name, rows in owned.items()}


def judge_customer_units(rows: Mapping[str, DataFrame]) -> DataFrame:
    """Per customer: stored rows, the distinct errors in ascending order, and whether the unit is accepted.

    Columns: CustomerID, Rows, Errors, Written.
    """
    judged = union_all([rows[t.stored].select("unit", _errors(t).alias("errors")) for t in UNIT_TABLES])
    counts = judged.groupBy("unit").agg(F.count(F.lit(1)).alias("Rows"))
    errors = (judged.select("unit", F.explode("errors").alias("error")).groupBy("unit")
              .agg(F.sort_array(F.collect_set("error")).alias("Errors")))
    return (counts.join(errors, "unit", "left")
            .select(F.col("unit").alias("CustomerID"), "Rows",
                    F.coalesce("Errors", F.array().cast("array<string>")).alias("Errors"),
                    F.col("Errors").isNull().alias("Written")))
