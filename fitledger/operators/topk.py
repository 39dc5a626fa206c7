"""Top-k selection without funnelling a group through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at
    most ``k`` rows per partition, so only those reach the final task."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_of: Column,
    salt_buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    Groups can be few and huge (a handful of levels over all users), so the
    ranking runs twice: first within (group, salt bucket) sub-groups, keeping
    ``k`` rows each, then within each group over at most ``k * salt_buckets``
    survivors.  The exact top-k of a group is always among the survivors."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salt_buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
