"""Subtotal labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_subtotal_label(df: DataFrame, dim: str, label: str, out: str) -> DataFrame:
    """Each row twice: once under its own ``dim`` value and once under ``label``.

    Grouping by the new column then yields per-value rows and a subtotal row
    in one aggregation; a real value equal to ``label`` merges with the subtotal."""
    return df.withColumn(out, F.explode(F.array(F.lit(label), F.col(dim).cast("string"))))
