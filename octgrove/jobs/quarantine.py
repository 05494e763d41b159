"""Helpers for quarantining invalid rows, so that no job drops them silently."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


class ValidationResult(NamedTuple):
    """The valid rows, and the invalid rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def split_valid_invalid(df: DataFrame, error_reason: Column) -> ValidationResult:
    """Split rows into valid and invalid by ``error_reason``, which is null for valid rows."""
    return ValidationResult(
        df.filter(error_reason.isNull()),
        df.withColumn("reason", error_reason).dropna(subset="reason"),
    )


def status_counts(statuses_df: DataFrame, weight: str = "1") -> DataFrame:
    """Aggregate validation results into ``status, n_rows``."""
    return statuses_df.groupBy("status").agg(expr(f"sum({weight}) AS n_rows"))
