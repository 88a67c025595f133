"""Customers linked through shared devices, as candidate shared-identity rings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit.operators import audit as A
from payaudit.operators.graph import connected_components


def device_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Edges between two different customers: a payment's account owner and its device's owner,
    and an authentication log's customer and its device's owner. Columns: src, dst (distinct)."""
    devices = tables["device"].select("DeviceID", F.col("CustomerID").alias("dst")).filter(F.col("DeviceID").isNotNull())
    pay = tables["payment"].select("AccountID", "DeviceID").filter(F.col("DeviceID").isNotNull())
    paid = (A.payments_with_owner(tables, pay).join(devices, "DeviceID", "inner")
            .select(F.col("CustomerID").alias("src"), "dst"))
    logged = (tables["auth_log"].select(F.col("CustomerID").alias("src"), "DeviceID")
              .filter(F.col("DeviceID").isNotNull()).join(devices, "DeviceID", "inner").select("src", "dst"))
    edges = paid.unionByName(logged)
    return (edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())


def shared_device_customer_groups(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per customer in a device-linked group of two or more. Columns: CustomerID, GroupID, GroupSize."""
    labels = connected_components(device_links(tables))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("GroupSize"))
    return (labels.join(sizes, "component")
            .filter(F.col("GroupSize") >= 2)
            .select(F.col("node").alias("CustomerID"), F.col("component").alias("GroupID"), "GroupSize"))
