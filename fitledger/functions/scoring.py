"""Banding, tiering, zero-filling and capping expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..rules import BonusTier, FollowerBands


def band_points(followers: Column, bands: FollowerBands) -> Column:
    """Points of the band holding ``followers``: lower bounds included, NULL to ``bands.null_points``."""
    expr = F.when(followers.isNull(), F.lit(bands.null_points)).when(followers < bands.bounds[0], bands.base)
    for upper, points in zip(bands.bounds[1:], bands.points[:-1]):
        expr = expr.when(followers < upper, points)
    return expr.otherwise(bands.points[-1]).cast("int")


def tier_bonus(counted: Column, occupation: Column, tiers: Sequence[BonusTier]) -> Column:
    """Bonus of the highest tier reached by ``counted`` for the coach's occupation, else 0.

    A NULL count or occupation reaches no tier."""
    ordered = sorted(tiers, key=lambda t: (t.occupation, -t.min_sessions))
    expr = None
    for tier in ordered:
        cond = (occupation == F.lit(tier.occupation)) & (counted >= tier.min_sessions)
        expr = F.when(cond, F.lit(tier.bonus)) if expr is None else expr.when(cond, F.lit(tier.bonus))
    return (F.lit(0) if expr is None else expr.otherwise(F.lit(0))).cast("int")


def zero_fill(col: Column) -> Column:
    """NULL becomes 0."""
    return F.coalesce(col, F.lit(0))


def cap(col: Column, limit: int) -> Column:
    """Upper cap that keeps NULL as NULL."""
    return F.when(col > limit, F.lit(limit).cast("long")).otherwise(col)


def zero_fill_and_cap(col: Column, limit: int) -> Column:
    """NULL becomes 0 first, then the cap applies (``least`` alone would turn NULL into the cap)."""
    return F.least(F.coalesce(col, F.lit(0).cast("long")), F.lit(limit).cast("long"))
