"""Grouped and global counts, and the claims-to-patients join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

__all__ = ["count_rows_by", "count_values_by", "count_where",
           "join_claims_patients"]


def count_rows_by(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per key (partial counts are combined before the shuffle)."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def count_values_by(df: DataFrame, keys: Sequence[str], column: str, name: str = "values") -> DataFrame:
    """Non-NULL values of ``column`` per key; not distinct, and 'NA' counts."""
    return df.groupBy(*keys).agg(F.count(column).alias(name))


def count_where(df: DataFrame, condition: Column, name: str = "rows") -> DataFrame:
    """One row: rows meeting ``condition`` (0 when none or the input is empty)."""
    return df.agg(F.count_if(condition).alias(name))


def join_claims_patients(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Each claim with every patient row of its patient_id (inner: orphan claims and
    NULL ids drop out). The patient's diagnosis is kept as ``patient_disease_name``
    next to the claim's own ``disease_name``."""
    return claims.join(patients.withColumnRenamed("disease_name", "patient_disease_name"),
                       "patient_id", "inner")
