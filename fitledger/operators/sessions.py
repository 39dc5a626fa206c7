"""Activity sessions: runs of events per key with gaps shorter than ``gap``.

Events are first counted per (key, gap-sized time bucket).  Two events in the
same bucket are less than one gap apart, so a bucket never splits a session;
this first step is a plain aggregation that combines map-side, however many
events one key holds.  Buckets are then stitched per key in time order: a
bucket opens a new session when its first event is at least ``gap`` after the
previous bucket's last event.  A key holds at most one bucket per gap of its
time span, so the per-key ordering step is bounded by time, not by volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_events(events: DataFrame, key: str, ts: str, gap: str, counts: dict[str, Column]) -> DataFrame:
    """Per (key, bucket): first and last event time, events and extra counts."""
    return events.groupBy(key, F.window(ts, gap).start.alias("bucket")).agg(
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        *[expr.alias(name) for name, expr in counts.items()],
    )


def stitch_buckets(buckets: DataFrame, key: str, gap_seconds: int, sums: list[str]) -> DataFrame:
    """Sessions from per-bucket summaries: (key, session_start, session_end = last
    event + gap, events, and the sum of each column in ``sums``)."""
    order = Window.partitionBy(key).orderBy("first_ts")
    previous_last = F.lag("last_ts").over(order)
    opens = previous_last.isNull() | (
        F.col("first_ts") >= F.timestamp_add("SECOND", F.lit(gap_seconds), previous_last)
    )
    numbered = buckets.withColumn("_opens", opens.cast("int")).withColumn(
        "_session", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sessions = numbered.groupBy(key, "_session").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("_last"),
        F.sum("events").alias("events"),
        *[F.sum(c).alias(c) for c in sums],
    )
    return sessions.select(
        key,
        "session_start",
        F.timestamp_add("SECOND", F.lit(gap_seconds), F.col("_last")).alias("session_end"),
        "events",
        *sums,
    )


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int, counts: dict[str, Column]) -> DataFrame:
    """Batch sessionization of ``events`` (NULL times are ignored)."""
    rows = events.where(F.col(ts).isNotNull())
    buckets = bucket_events(rows, key, ts, f"{gap_seconds} seconds", counts)
    return stitch_buckets(buckets, key, gap_seconds, list(counts))
