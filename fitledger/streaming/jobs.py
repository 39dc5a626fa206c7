"""Incremental versions of the per-user and per-day counters.

Each job reads a warehouse table as a file stream (new Parquet files are new
rows, in any order and batching), keeps its running aggregates in Spark's
checkpointed state store, and merges each micro-batch's updated keys with their
absolute values into a ``KeyedTable``, which holds one row for each key after every
batch.  The state store makes every input row count exactly once across restarts;
a batch delivered again changes nothing in the table.  Nothing is dropped for
arriving late: no watermark evicts state.

``start_*`` functions start a query; ``current_*`` functions read the latest
value of every key; ``run_*`` functions process everything present in a
warehouse folder in a fresh run folder and return the final view.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import hex_prefix_seconds, id_time, time_in
from ..operators.measures import aggregate_sources
from ..operators.sessions import stitch_buckets
from ..rules import COMMUNITY_AS_WRITTEN, COMMUNITY_CORRECTED, SETTLEMENT_AS_WRITTEN, CommunityRules, SettlementRules
from ..sources import SCHEMAS, KeyedTable, StoredTable, Warehouse, new_run_folder, snapshot, table_path
from ..plans import community
from ..plans.score_upkeep import MEASURES, score_rows, with_measures
from ..plans.settlement import finished_sessions
from ..sources.stored import read_if_present
from ..sources.tables import read_checked

SESSION_GAP_SECONDS = 30 * 60


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A warehouse table read as a stream of Parquet files with its declared schema.

    Files already present are checked against the declared schema first (an
    empty folder is fine: the stream waits for files)."""
    path = table_path(root, name)
    read_if_present(lambda: read_checked(spark, name, path))
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _start(
    agg: DataFrame, keys: list[str], table: str, checkpoint: str, available_now: bool, after_batch=None
) -> StreamingQuery:
    """Start merging ``agg`` into the keyed table; ``after_batch`` gets each batch and the table once it is merged."""
    sink = KeyedTable(agg.sparkSession, table, keys)
    sink.declare(agg.schema)

    def store(batch: DataFrame, batch_id: int) -> None:
        own = KeyedTable(batch.sparkSession, table, keys)
        own.write_batch(batch, batch_id)
        if after_batch:
            after_batch(batch, own)

    writer = agg.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------------ likes sent


def likes_sent_updates(reactions: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Running likes sent per user over the retained like rows."""
    end = rules.year.end_exclusive if rules.sent_window_end_inclusive else rules.year.end
    rows = snapshot(reactions, rules.activity_snapshot).where(
        (F.col("kind") == "like")
        & (F.col("target_type") == rules.like_target)
        & time_in(F.col("created_ts"), rules.year.start, end)
    )
    return rows.groupBy("user_id").agg(F.sum("like_count").alias("likes_sent"))


def start_likes_sent(reactions_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start the likes-sent stream into the keyed table ``table``."""
    return _start(likes_sent_updates(reactions_stream), ["user_id"], table, checkpoint, available_now)


def current_likes_sent(spark: SparkSession, table: str) -> DataFrame:
    """Latest likes sent per user."""
    return KeyedTable(spark, table, ["user_id"]).current().select("user_id", "likes_sent")


# ------------------------------------------------------------------ comments per day


def comments_daily_updates(comments: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Running comments per day (from the id time) and author."""
    rows = snapshot(comments, rules.activity_snapshot).where(
        (F.col("target_type") == rules.comment_target) & hex_prefix_seconds(F.col("comment_id")).isNotNull()
    )
    return rows.groupBy(F.to_date(id_time(F.col("comment_id"))).alias("day"), "author_id").agg(
        F.count(F.lit(1)).alias("comments")
    )


def start_comments_daily(comments_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start the daily-comments stream into ``table``."""
    return _start(comments_daily_updates(comments_stream), ["day", "author_id"], table, checkpoint, available_now)


def current_comments_daily(spark: SparkSession, table: str) -> DataFrame:
    """Latest comments per day and author."""
    return KeyedTable(spark, table, ["day", "author_id"]).current().select("day", "author_id", "comments")


# ------------------------------------------------------------------ hourly reactions


def reaction_hourly_updates(reactions: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Running rows and like totals per clock hour of creation and kind."""
    rows = snapshot(reactions, rules.activity_snapshot).where(F.col("created_ts").isNotNull())
    counts = rows.groupBy(F.window("created_ts", "1 hour").alias("w"), "kind").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("like_count").alias("like_total")
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "kind", "rows", "like_total"
    )


def start_reaction_hourly(
    reactions_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, windows: str | None = None
):
    """Start the hourly-reactions stream into ``table``.

    With a folder ``windows``, each batch also publishes the windows that it changed:
    the folder has one partition of files for each day, and the days concerned are
    replaced, so readers find every window once, in its latest state."""

    def publish(batch: DataFrame, current: KeyedTable) -> None:
        day = F.to_date("window_start").alias("day")
        rows = current.current().withColumn("day", day).join(batch.select(day).distinct(), "day", "left_semi")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(windows)

    updates = reaction_hourly_updates(reactions_stream)
    return _start(updates, ["window_start", "kind"], table, checkpoint, available_now, publish if windows else None)


WINDOW_COLUMNS = ["window_start", "window_end", "kind", "rows", "like_total"]


def current_reaction_hourly(spark: SparkSession, table: str) -> DataFrame:
    """Latest counts per hourly window and kind."""
    return KeyedTable(spark, table, ["window_start", "kind"]).current().select(*WINDOW_COLUMNS)


def published_windows(spark: SparkSession, table: str, windows: str) -> DataFrame:
    """The windows published so far to the folder ``windows`` of the stream that keeps ``table``."""
    published = read_if_present(lambda: spark.read.parquet(windows))
    return current_reaction_hourly(spark, table).limit(0) if published is None else published.select(*WINDOW_COLUMNS)


# ------------------------------------------------------------------ attendance


def attendance_updates(
    assignments: DataFrame, sessions: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN
) -> DataFrame:
    """Per (coach, session): abnormal and absent joined rows.  The session table is
    read whole and joined to the stream; coach totals are summed from these keys."""
    rows = snapshot(assignments, rules.snapshot).where(
        time_in(F.col("start_ts"), rules.period.start, rules.period.end_exclusive)
    )
    joined = rows.select("coach_id", "session_id").join(
        finished_sessions(sessions, rules).select("session_id", "abnormal_type"), "session_id"
    )
    return joined.groupBy("coach_id", "session_id").agg(
        F.count_if(F.col("abnormal_type").isin("late", "absent")).alias("abnormal_rows"),
        F.count_if(F.col("abnormal_type") == "absent").alias("absent_rows"),
    )


def start_attendance(
    assignments_stream: DataFrame, sessions: DataFrame, table: str, checkpoint: str, available_now: bool = True
):
    """Start the attendance stream (assignments joined to the whole sessions table) into ``table``."""
    updates = attendance_updates(assignments_stream, sessions)
    return _start(updates, ["coach_id", "session_id"], table, checkpoint, available_now)


def current_attendance(spark: SparkSession, table: str) -> DataFrame:
    """Coach totals summed from the latest per-session counts."""
    per_session = KeyedTable(spark, table, ["coach_id", "session_id"]).current()
    return per_session.groupBy("coach_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("abnormal_rows").alias("abnormal_count"),
        F.sum("absent_rows").alias("absent_count"),
    )


# ------------------------------------------------------------------ honor deduplication


def honor_updates(post_honors: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Running copies and greatest kind, user and post per honor id."""
    rows = snapshot(post_honors, rules.activity_snapshot)
    return rows.groupBy("honor_id").agg(
        F.max("kind").alias("kind"),
        F.max("user_id").alias("user_id"),
        F.max("post_id").alias("post_id"),
        F.count(F.lit(1)).alias("copies"),
    )


def start_honor_dedup(honors_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start the honor deduplication stream into ``table``."""
    return _start(honor_updates(honors_stream), ["honor_id"], table, checkpoint, available_now)


def current_honors(spark: SparkSession, table: str) -> DataFrame:
    """One row per honor id with its latest values."""
    return KeyedTable(spark, table, ["honor_id"]).current().select("honor_id", "kind", "user_id", "post_id", "copies")


# ------------------------------------------------------------------ reaction sessions


def reaction_bucket_updates(reactions: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Per (user, 30-minute bucket): first and last reaction time, reactions and likes."""
    rows = snapshot(reactions, rules.activity_snapshot).where(F.col("created_ts").isNotNull())
    return rows.groupBy("user_id", F.window("created_ts", f"{SESSION_GAP_SECONDS} seconds").start.alias("bucket")).agg(
        F.min("created_ts").alias("first_ts"),
        F.max("created_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("kind") == "like").alias("likes"),
    )


def start_reaction_sessions(reactions_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start the reaction-bucket stream that sessions are stitched from into ``table``."""
    return _start(reaction_bucket_updates(reactions_stream), ["user_id", "bucket"], table, checkpoint, available_now)


def current_reaction_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Sessions stitched from the latest bucket summaries; a late reaction that
    bridges two sessions merges them, and nothing is emitted twice."""
    buckets = KeyedTable(spark, table, ["user_id", "bucket"]).current()
    return stitch_buckets(buckets, "user_id", SESSION_GAP_SECONDS, ["likes"]).select(
        "user_id", "session_start", "session_end", "events", "likes"
    )


# ------------------------------------------------------------------ community score

ACTIVITY_TABLES = ("comments", "reactions", "post_honors", "reports", "verifications")


def activity_updates(streams: Mapping[str, DataFrame], rules: CommunityRules = COMMUNITY_CORRECTED) -> DataFrame:
    """Running measures of each user over all streamed tables, kept in one state."""
    sources = [
        community.comments_sent_source(streams["comments"], rules),
        community.reactions_sent_source(streams["reactions"], rules),
        community.honors_source(streams["post_honors"], rules),
        community.punishment_source(streams["reports"], rules),
        community.verification_source(streams["verifications"], rules),
    ]
    return aggregate_sources("user_id", sources)


def start_live_scores(
    tables: Mapping[str, DataFrame],
    streams: Mapping[str, DataFrame],
    table: str,
    checkpoint: str,
    available_now: bool = True,
    rules: CommunityRules = COMMUNITY_CORRECTED,
) -> StreamingQuery:
    """Start keeping the community scores at ``table`` up to date with the streamed activity.

    ``tables`` are read whole when the table is first made, which then holds every
    scored user, with zeros.  Of their activity tables only the columns are used.  Each
    batch brings its users' measures as totals so far, so one that is delivered again
    changes nothing."""
    spark = tables["posts"].sparkSession
    silent = {name: tables[name] for name in ("posts", "user_levels", "post_tags")} | {name: tables[name].limit(0) for name in ACTIVITY_TABLES}
    unnamed = {"user_name": F.lit(None).cast("string"), "level": F.lit(None).cast("int")}  # they may differ between rows of one key
    first = community.raw_user_features(silent, rules).withColumns(unnamed).distinct()
    StoredTable(spark, table).replace(score_rows(first, rules), -1)

    def store(batch: DataFrame, batch_id: int) -> None:
        scores = StoredTable(batch.sparkSession, table)
        if batch_id > scores.latest_version():
            scores.replace(with_measures(scores.current(), batch, rules), batch_id)

    writer = activity_updates(streams, rules).writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_live_scores(spark: SparkSession, table: str) -> DataFrame:
    """Latest measures and score per user and number of followers."""
    return StoredTable(spark, table).current().select("user_id", "followers", *MEASURES, "score")


# ------------------------------------------------------------------ whole-folder runs


def _run(spark: SparkSession, purpose: str, start) -> str:
    folder = new_run_folder(spark, purpose)
    table = os.path.join(folder, "table")
    query = start(table, os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return table


def run_likes_sent_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _run(spark, "likes_sent", lambda t, c: start_likes_sent(stream_table(spark, data_dir, "reactions"), t, c))
    return current_likes_sent(spark, table)


def run_comments_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _run(
        spark, "comments_daily", lambda t, c: start_comments_daily(stream_table(spark, data_dir, "comments"), t, c)
    )
    return current_comments_daily(spark, table)


def run_reaction_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published hourly windows after the whole snapshot has streamed in."""
    windows = os.path.join(new_run_folder(spark, "reaction_windows"), "windows")
    table = _run(
        spark,
        "reaction_hourly",
        lambda t, c: start_reaction_hourly(stream_table(spark, data_dir, "reactions"), t, c, windows=windows),
    )
    return published_windows(spark, table, windows)


def run_attendance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = Warehouse(spark, data_dir).table("sessions")
    table = _run(
        spark,
        "attendance",
        lambda t, c: start_attendance(stream_table(spark, data_dir, "assignments"), sessions, t, c),
    )
    return current_attendance(spark, table)


def run_honor_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _run(
        spark, "honor_dedup", lambda t, c: start_honor_dedup(stream_table(spark, data_dir, "post_honors"), t, c)
    )
    return current_honors(spark, table)


def run_reaction_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _run(
        spark,
        "reaction_sessions",
        lambda t, c: start_reaction_sessions(stream_table(spark, data_dir, "reactions"), t, c),
    )
    return current_reaction_sessions(spark, table)


def run_live_community_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community scores after all activity of the folder has streamed in."""
    streams = {name: stream_table(spark, data_dir, name) for name in ACTIVITY_TABLES}
    table = _run(spark, "live_scores", lambda t, c: start_live_scores(community.load_tables(spark, data_dir), streams, t, c))
    return current_live_scores(spark, table)
