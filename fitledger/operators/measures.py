"""Many per-key measures from many sources in one aggregation.

A report that attaches eight per-user aggregates to a spine would naively
aggregate each source and chain eight left joins, i.e. eight shuffles of
aggregates plus eight sort-merge joins.  Instead each source is projected to
``(key, its own value columns)``, the projections are unioned by name (other
sources' columns are NULL), and one ``groupBy(key)`` evaluates every source's
aggregates over its own columns.  Partial aggregation runs map-side before the
single shuffle, so even a key holding a third of all rows sends one partial row
per task; the result then needs a single join to the spine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class MeasureSource:
    """Filtered rows of one source (``key`` plus private value columns) and the
    aggregates that turn them into measures."""

    rows: DataFrame
    aggregates: tuple[Column, ...]

    def aggregate(self, key: str) -> DataFrame:
        """The measures of this source alone: one row per key that has a row."""
        return self.rows.groupBy(key).agg(*self.aggregates)


def aggregate_sources(
    key: str | Sequence[str], sources: Sequence[MeasureSource], aggregates: Sequence[Column] | None = None
) -> DataFrame:
    """Every source's measures per key, from one union and one aggregation.

    ``key`` may hold several columns (e.g. the user and a variant tag carried by
    every source row); ``aggregates`` replaces the sources' own list when
    several sources share private column names that the key keeps apart."""
    union = sources[0].rows
    for source in sources[1:]:
        union = union.unionByName(source.rows, allowMissingColumns=True)
    keys = [key] if isinstance(key, str) else list(key)
    if aggregates is None:
        aggregates = [agg for source in sources for agg in source.aggregates]
    return union.groupBy(*keys).agg(*aggregates)
