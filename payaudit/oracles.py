"""Reference SQL for queries whose result SQL can state exactly.

Each .sql file sits beside the code of the query it checks and is named for what it computes. The
SQL reads views named as the stored tables (bank_customer, payment, ...) and runs on DuckDB, so the
Spark plans can be compared with an independent engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Query name -> SQL file, relative to the package.
SQL_FILES: dict[str, str] = {
    "risk_tag_mismatch": "operators/risk_tag_mismatch.sql",
    "card_account_mismatch": "operators/card_account_mismatch.sql",
    "device_owner_mismatch": "operators/device_owner_mismatch.sql",
    "auth_log_owner_mismatch": "operators/auth_log_owner_mismatch.sql",
    "cccd_format_check": "operators/cccd_format_check.sql",
    "invalid_cccd_rows": "operators/invalid_cccd_rows.sql",
    "risk_score_range_check": "operators/risk_score_range_check.sql",
    "out_of_range_risk_scores": "operators/out_of_range_risk_scores.sql",
    "primary_key_check": "operators/primary_key_check.sql",
    "foreign_key_check": "operators/foreign_key_check.sql",
    "null_check": "operators/null_check.sql",
    "allowed_values_check": "operators/allowed_values_check.sql",
    "off_list_values": "operators/off_list_values.sql",
    "assign_surrogate_keys": "operators/assign_surrogate_keys.sql",
    "apply_auth_log_links": "operators/apply_auth_log_links.sql",
    "deduplicate_payments": "plans/deduplicate_payments.sql",
    "merge_payment_batches": "plans/merge_payment_batches.sql",
    "append_payment_batches": "plans/append_payment_batches.sql",
    "customer_daily_spend": "plans/customer_daily_spend.sql",
    "payment_quality_by_day": "plans/payment_quality_by_day.sql",
    "payment_audit_mart": "plans/payment_audit_mart.sql",
    "quarantine_invalid_payments": "plans/quarantine_invalid_payments.sql",
    "incremental_quality_report": "plans/incremental_quality_report.sql",
    "null_violation_rows": "operators/null_violation_rows.sql",
    "duplicate_primary_keys": "operators/duplicate_primary_keys.sql",
    "over_width_values": "operators/over_width_values.sql",
    "width_check": "operators/width_check.sql",
    "normalize_listed_values": "operators/normalize_listed_values.sql",
    "payment_velocity_by_device": "plans/payment_velocity_by_device.sql",
    "column_profile": "operators/column_profile.sql",
}


def load(relative: str) -> str:
    return (_HERE / relative).read_text()


def oracle_sql() -> dict[str, str]:
    return {name: load(path) for name, path in SQL_FILES.items()}
