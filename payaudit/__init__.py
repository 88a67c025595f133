"""Contract-driven data-quality checks and payment audits for banking tables, on Spark DataFrames."""

from payaudit import contract

__all__ = ["contract"]
