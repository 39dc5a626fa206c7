"""Load checks and quarantines that run before the reports.

Snapshot row counts, malformed comment ids, reaction type spellings, rows that
reached only a later snapshot, repeated assignment rows, assignments of
unrostered coaches, assignment start times that disagree with sessions,
assignment changes between snapshots, sessions with conflicting versions and
the checked load of one assignment snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ntz
from ..functions.timecodes import HEX8
from ..rules import (
    ASSIGNMENT_SNAPSHOTS,
    COMMUNITY_AS_WRITTEN,
    REACTION_SNAPSHOTS,
    SETTLEMENT_AS_WRITTEN,
    CommunityRules,
    SettlementRules,
    SnapshotPair,
)
from ..sources import SNAPSHOT_TABLES, Warehouse, check_schema, new_run_folder, snapshot, table_path, write_partition
from ..sources.sinks import null_safe_join_condition
from .settlement import period_assignments

WELL_FORMED_ID = r"\A[0-9a-f]{24}\z"


def row_identity(df: DataFrame):
    """A struct standing for a whole row; long free text enters by its SHA-256 digest."""
    return F.struct(*[F.sha2(F.col(c), 256).alias(c) if c == "content" else F.col(c) for c in df.columns])


def snapshot_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows of every dated table per snapshot."""
    out = None
    for name in SNAPSHOT_TABLES:
        df = tables[name]
        counts = df.groupBy("snapshot_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(row_identity(df)).alias("distinct_rows")
        )
        counts = counts.select(F.lit(name).alias("table_name"), "snapshot_date", "rows", "distinct_rows")
        out = counts if out is None else out.unionByName(counts)
    return out


def malformed_comment_ids(comments: DataFrame) -> DataFrame:
    """Comment ids that are not 24 lower-case hex digits, over all snapshots."""
    bad = comments.where(~F.coalesce(F.col("comment_id").rlike(WELL_FORMED_ID), F.lit(False)))
    counts = bad.groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("snapshot_date").alias("snapshots")
    )
    return counts.withColumn("has_time", F.coalesce(F.col("comment_id").rlike(HEX8), F.lit(False)))


def reaction_type_spellings(reactions: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Per kind and exact target type spelling: rows, users, and whether the score counts them."""
    rows = snapshot(reactions, rules.activity_snapshot)
    counted = ((F.col("kind") == "like") & (F.col("target_type") == rules.like_target)) | (
        (F.col("kind") == "bookmark") & (F.col("target_type") == rules.bookmark_target)
    )
    counts = rows.groupBy("kind", "target_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )
    return counts.select("kind", "target_type", "rows", "users", F.coalesce(counted, F.lit(False)).alias("counted"))


def late_reactions(reactions: DataFrame, pair: SnapshotPair = REACTION_SNAPSHOTS) -> DataFrame:
    """Rows of the new snapshot created before it that no row of the old snapshot
    equals (NULLs compare equal); repeats count."""
    columns = [c for c in reactions.columns if c != "snapshot_date"]
    new = snapshot(reactions, pair.new).where(F.col("created_ts") < ntz(pair.new)).select(*columns)
    old = snapshot(reactions, pair.old).select(*columns).distinct()
    late = new.join(old, null_safe_join_condition(new, old, columns), "left_anti")
    return late.groupBy(F.to_date("created_ts").alias("day"), "kind").agg(F.count(F.lit(1)).alias("late_rows"))


def duplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Groups of assignment rows equal in every column, with their number of copies."""
    keys = ["snapshot_date", "relation_id", "session_id", "coach_id", "start_ts"]
    counts = assignments.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def unrostered_assignments(
    assignments: DataFrame, coaches: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN
) -> DataFrame:
    """Coaches assigned in the period without an online roster row; ``on_roster``
    tells whether they have a row of another status."""
    per_coach = period_assignments(assignments, rules).groupBy("coach_id").agg(
        F.count(F.lit(1)).alias("assignments"), F.count_distinct("session_id").alias("sessions")
    )
    rostered = coaches.groupBy("coach_id").agg(
        F.max(F.col("status") == rules.online_status).alias("_online"), F.lit(True).alias("on_roster")
    )
    rows = per_coach.join(rostered, "coach_id", "left").where(~F.coalesce(F.col("_online"), F.lit(False)))
    return rows.select(
        "coach_id", F.coalesce(F.col("on_roster"), F.lit(False)).alias("on_roster"), "assignments", "sessions"
    )


def assignment_start_check(
    assignments: DataFrame, sessions: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN
) -> DataFrame:
    """Assignment rows of the snapshot whose session is missing, whose start is NULL,
    or whose start matches no version of the session; one row per failing row.

    Both lookups are joins to distinct keys (session ids, and session-start
    pairs), so no per-session list is ever built."""
    known = sessions.select("session_id").distinct().withColumn("_known", F.lit(True))
    starts = sessions.select("session_id", "start_ts").distinct().withColumn("_start_ok", F.lit(True))
    rows = snapshot(assignments, rules.snapshot).join(known, "session_id", "left").join(
        starts, ["session_id", "start_ts"], "left"
    )
    issue = (
        F.when(F.col("_known").isNull(), F.lit("missing_session"))
        .when(F.col("start_ts").isNull(), F.lit("null_start"))
        .when(F.col("_start_ok").isNull(), F.lit("start_mismatch"))
    )
    return rows.select("relation_id", "session_id", "coach_id", "start_ts", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def assignment_snapshot_changes(assignments: DataFrame, pair: SnapshotPair = ASSIGNMENT_SNAPSHOTS) -> DataFrame:
    """Distinct coach-session pairs added to or removed from the newer snapshot."""
    old = snapshot(assignments, pair.old).select("session_id", "coach_id").distinct()
    new = snapshot(assignments, pair.new).select("session_id", "coach_id").distinct()
    added = new.join(old, ["session_id", "coach_id"], "left_anti").withColumn("change", F.lit("added"))
    removed = old.join(new, ["session_id", "coach_id"], "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed)


def session_version_conflicts(sessions: DataFrame) -> DataFrame:
    """Sessions with two or more distinct rows and the abnormality values they hold."""
    versions = sessions.distinct().groupBy("session_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sort_array(F.collect_set("abnormal_type")).alias("abnormal_types"),
        F.max(F.col("abnormal_type").isNull()).alias("has_null_abnormal"),
    )
    return versions.where(F.col("versions") >= 2)


def assignment_snapshot_stats(assignments: DataFrame, day: dt.date) -> DataFrame:
    """One row describing a snapshot of assignments; zeros for an empty snapshot."""
    rows = snapshot(assignments, day)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(row_identity(rows)).alias("distinct_rows"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("coach_id").alias("coaches"),
        F.count_if(F.col("start_ts").isNull()).alias("null_start"),
    ).select(F.lit(day).alias("snapshot_date"), "rows", "distinct_rows", "sessions", "coaches", "null_start")


def load_assignment_snapshot(spark: SparkSession, source_path: str, target: str, day: dt.date) -> DataFrame:
    """Check the source's columns and types, then write its rows of ``day`` as the
    ``snapshot_date=day`` partition of ``target``, replacing only that partition.
    Returns the snapshot's row counts read back from the written partition."""
    source = check_schema("assignments", spark.read.parquet(source_path))
    rows = snapshot(source, day).drop("snapshot_date")
    write_partition(rows, target, "snapshot_date", day)
    loaded = spark.read.schema(source.schema).parquet(target).where(F.col("snapshot_date") == F.lit(day))
    return assignment_snapshot_stats(check_schema("assignments", loaded), day)


def write_quarantine(rows: DataFrame, table_path: str, column: str, value) -> None:
    """Write failing rows as one partition of a quarantine table, replacing it on rerun."""
    write_partition(rows, table_path, column, value)


# ------------------------------------------------------------------ jobs over a warehouse folder


def run_snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return snapshot_row_counts({name: wh.table(name) for name in SNAPSHOT_TABLES})


def run_malformed_comment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return malformed_comment_ids(Warehouse(spark, data_dir).table("comments"))


def run_reaction_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reaction_type_spellings(Warehouse(spark, data_dir).table("reactions"))


def run_late_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_reactions(Warehouse(spark, data_dir).table("reactions"))


def run_duplicate_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_assignments(Warehouse(spark, data_dir).table("assignments"))


def run_unrostered_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return unrostered_assignments(wh.table("assignments"), wh.table("coaches"))


def run_assignment_start_check(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return assignment_start_check(wh.table("assignments"), wh.table("sessions"))


def run_assignment_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignment_snapshot_changes(Warehouse(spark, data_dir).table("assignments"))


def run_session_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_version_conflicts(Warehouse(spark, data_dir).table("sessions"))


def run_assignment_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the settlement's assignment snapshot into a table in a fresh run folder and report what arrived."""
    target = new_run_folder(spark, "assignment_load")
    return load_assignment_snapshot(spark, table_path(data_dir, "assignments"), target, SETTLEMENT_AS_WRITTEN.snapshot)
