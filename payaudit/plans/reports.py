"""Quality and audit reports, and the gated daily run.

The quality report lists the four source check families in order: 47 null rules, 5 uniqueness
rules, 1 format rule and 15 foreign-key rules (68 rows). The extended report continues with value
lists, ranges, primary keys and widths (127 rows), which matter when the storage enforced none of
the declared constraints. Reports are small DataFrames; building them is one Spark job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payaudit import contract as C
from payaudit.operators import audit as A
from payaudit.operators import checks as Q
from payaudit.sources.sinks import write_report

HIGH_VALUE_AUTH = "High-Value Transaction Auth"
UNVERIFIED_DEVICE = "Unverified Device Usage"
DAILY_LIMIT_AUTH = "Daily Transaction Limit Auth"


class QualityGateError(RuntimeError):
    """Raised by the daily run when any quality rule fails; the audit did not run."""

    def __init__(self, failed: list, report_path: str | None):
        self.failed = failed
        self.report_path = report_path
        names = ", ".join(f"{r['Table']}.{r['Column']} {r['Check']}" for r in failed[:10])
        super().__init__(f"{len(failed)} data quality checks failed: {names}")


class AuditFailedError(RuntimeError):
    """Raised by the daily run only when asked to fail on audit findings."""


def source_rules(collation: str | None = None, strict_format: bool = False) -> list[Q.Rule]:
    """The 68 rules of the source report, in its order."""
    kwargs = {} if collation is None else {"collation": collation}
    return (Q.null_rules() + Q.uniqueness_rules(**kwargs) + Q.format_rules(strict_format)
            + Q.foreign_key_rules())


def extended_rules() -> list[Q.Rule]:
    """The 59 rules that follow the source report in the extended one."""
    return Q.allowed_rules() + Q.range_rules() + Q.primary_key_rules() + Q.width_rules()


def quality_report(tables: Mapping[str, DataFrame], extended: bool = False,
                   stored: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """PASS/FAIL report, one row per rule, numbered by Ordinal.

    `tables` carry the declared types. For the extended report, `stored` are the same tables as
    read, before conversion (the width rule judges stored values); they default to `tables`.
    Columns: Ordinal, Table, Column, Check, Status, Details, Violations.
    """
    rules = source_rules() + (extended_rules() if extended else [])
    same = stored is None or all(stored.get(k) is df for k, df in tables.items())
    if not extended or same:
        # One aggregate per table judges all of its row-level rules.
        return Q.as_report(Q.count_violations(tables, rules))
    width_from = len(rules) - len(Q.width_rules())
    counts = Q.count_violations(tables, rules[:width_from]).unionByName(
        Q.count_violations(stored, rules[width_from:], first=width_from + 1))
    return Q.as_report(counts)


def write_quality_report(report: DataFrame, path: str) -> DataFrame:
    """Compute a report once, write it as one CSV file (replacing any earlier one) and return it.

    A report has one row per rule, so keeping it on the driver is bounded by the contract.
    """
    rows = report.collect()
    local = report.sparkSession.createDataFrame(rows, report.schema)
    write_report(local, path)
    return local


def failed_checks(report: DataFrame) -> DataFrame:
    """The rows of a report whose Status is FAIL."""
    return report.filter(F.col("Status") == "FAIL")


def audit_counts(tables: Mapping[str, DataFrame], as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Violation counts of the three audit rules. Columns: Ordinal, Check, Violations."""
    rules = [
        (1, HIGH_VALUE_AUTH, A.high_value_without_auth(tables)),
        (2, UNVERIFIED_DEVICE, A.unverified_device_usage(tables)),
        (3, DAILY_LIMIT_AUTH, A.daily_limit_without_auth(tables, as_of=as_of)),
    ]
    parts = [rows.agg(F.count(F.lit(1)).alias("Violations"))
             .select(F.lit(o).alias("Ordinal"), F.lit(name).alias("Check"), "Violations")
             for o, name, rows in rules]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def audit_details(check: F.Column, n: F.Column) -> F.Column:
    ns = n.cast("string")
    return (F.when(check == HIGH_VALUE_AUTH, F.concat(ns, F.lit(" transactions >10M VND without strong auth")))
            .when(check == UNVERIFIED_DEVICE, F.concat(ns, F.lit(" transactions from unverified devices")))
            .otherwise(F.concat(ns, F.lit(" customers with >20M VND/day without strong auth"))))


def audit_report(tables: Mapping[str, DataFrame], as_of=C.DEFAULT_AS_OF, with_ordinal: bool = False) -> DataFrame:
    """One PASS/FAIL row per audit rule. Columns: Check, Status, Details, Violations."""
    n = F.col("Violations")
    cols = [F.col("Ordinal")] if with_ordinal else []
    return (audit_counts(tables, as_of).coalesce(1).sortWithinPartitions("Ordinal")
            .select(*cols, "Check", Q.status(n).alias("Status"), audit_details(F.col("Check"), n).alias("Details"), n))
