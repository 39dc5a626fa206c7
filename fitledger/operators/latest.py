"""Latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (compared left to right, NULL lowest).

    Runs as a single hash aggregate of ``max(struct(order..., rest...))``, which
    combines map-side, so a key holding a third of the rows costs no more than
    any other; no per-key sort or window is needed."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    ordered = list(order) + rest
    best = df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in ordered]).select(
        *df.columns
    )
