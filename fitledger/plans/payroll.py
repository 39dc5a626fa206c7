"""Payroll audits: what the settlement counted, what changed since, and classes paid twice over.

Each compares assignments with the sessions they name.  Repeated rows on either side
change nothing, and coaches need no roster row unless a bonus is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import tier_bonus, time_in
from ..operators.graph import split_join
from ..rules import ASSIGNMENT_SNAPSHOTS, SETTLEMENT_AS_WRITTEN, SettlementRules, SnapshotPair
from ..sources import SCHEMAS, SnapshotHistory, Warehouse, new_run_folder, snapshot
from .settlement import ABSENT, active_coaches, finished_sessions, period_assignments

LATE = "late"


def _in_period(start: Column, rules: SettlementRules) -> Column:
    return F.coalesce(time_in(start, rules.period.start, rules.period.end_exclusive), F.lit(False))


def settlement_adjustments(
    assignments: DataFrame,
    sessions: DataFrame,
    coaches: DataFrame,
    pair: SnapshotPair = ASSIGNMENT_SNAPSHOTS,
    rules: SettlementRules = SETTLEMENT_AS_WRITTEN,
) -> DataFrame:
    """Per coach: finished sessions of the period and the bonus by a provisional and a final snapshot.

    ``added`` and ``removed`` are the sessions held by one snapshot only.  The bonus is
    the highest over the coach's online roster rows, from the sessions without an
    absence."""
    old, new = F.col("snapshot_date") == F.lit(pair.old), F.col("snapshot_date") == F.lit(pair.new)
    held = assignments.where((old | new) & _in_period(F.col("start_ts"), rules)).groupBy("coach_id", "session_id").agg(F.max(old).alias("old"), F.max(new).alias("new"))
    absent = F.coalesce(F.col("abnormal_type") == ABSENT, F.lit(False))
    finished = finished_sessions(sessions, rules).groupBy("session_id").agg(F.max(absent).alias("absent"))
    totals = held.join(finished, "session_id").groupBy("coach_id").agg(
        F.count_if("old").alias("old_sessions"),
        F.count_if("new").alias("new_sessions"),
        F.count_if(F.expr("new AND NOT old")).alias("added"),
        F.count_if(F.expr("old AND NOT new")).alias("removed"),
        F.count_if(F.expr("old AND NOT absent")).alias("old_paid"),
        F.count_if(F.expr("new AND NOT absent")).alias("new_paid"),
    )
    roster = active_coaches(coaches, rules).select("coach_id", "occupation_type").distinct()
    counts = ["old_sessions", "new_sessions", "added", "removed"]
    rows = totals.join(roster, "coach_id", "left").groupBy("coach_id", *counts).agg(
        *[F.max(tier_bonus(F.col(f"{when}_paid"), F.col("occupation_type"), rules.tiers)).alias(f"{when}_bonus") for when in ("old", "new")]
    )
    return rows.select("coach_id", *counts, "old_bonus", "new_bonus", (F.col("new_bonus") - F.col("old_bonus")).alias("bonus_change"))


def double_booked_coaches(assignments: DataFrame, sessions: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN) -> DataFrame:
    """Coaches with several finished sessions that start at the same moment, by the sessions table."""
    assigned = period_assignments(assignments, rules).select("coach_id", "session_id").distinct()
    classes = finished_sessions(sessions, rules).select("session_id", "start_ts", "venue").distinct()
    together = assigned.join(classes, "session_id").groupBy("coach_id", "start_ts").agg(
        F.sort_array(F.collect_set("session_id")).alias("session_ids"), F.size(F.collect_set("venue")).cast("long").alias("venues")
    )
    rows = together.select("coach_id", "start_ts", F.size("session_ids").cast("long").alias("sessions"), "session_ids", "venues")
    return rows.where("sessions > 1")


def settlement_ledger(assignments: DataFrame, sessions: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN) -> DataFrame:
    """Every class assigned to a coach in the period, and how the settlement treats it.

    A class belongs to the period if its assignment or the sessions table dates it there."""
    pairs = snapshot(assignments, rules.snapshot).groupBy("coach_id", "session_id").agg(F.max(_in_period(F.col("start_ts"), rules)).alias("dated"))
    finished = F.coalesce(F.col("status") == rules.finished_status, F.lit(False))
    classes = sessions.groupBy("session_id").agg(
        F.min("start_ts").alias("class_start"),
        F.max(_in_period(F.col("start_ts"), rules)).alias("held"),
        F.max(finished).alias("finished"),
        *[F.max(finished & F.coalesce(F.col("abnormal_type") == kind, F.lit(False))).alias(kind) for kind in (ABSENT, LATE)],
    )
    rows = split_join(pairs, classes, "session_id", "left").where("dated OR held")
    outcome = (
        F.when(F.col("finished").isNull(), "unknown_class")
        .when(~F.col("finished"), "not_finished")
        .when(~F.col("dated"), "other_date")
        .when(F.col(ABSENT), ABSENT)
        .when(F.col(LATE), LATE)
        .otherwise("full")
    )
    return rows.select("coach_id", "session_id", "class_start", outcome.alias("outcome"))


def keep_assignment_history(spark: SparkSession, assignments: DataFrame, path: str) -> SnapshotHistory:
    """Add all assignment snapshots that are not in the history at ``path`` yet, oldest first."""
    history = SnapshotHistory(spark, path, SCHEMAS["assignments"])
    days = [r[0] for r in assignments.select("snapshot_date").distinct().collect()]
    for day in sorted(set(days) - set(history.snapshots())):
        history.add(snapshot(assignments, day), day)
    return history


# ------------------------------------------------------------------ jobs over a warehouse folder


def run_settlement_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return settlement_adjustments(wh.table("assignments"), wh.table("sessions"), wh.table("coaches"))


def run_double_booked_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return double_booked_coaches(wh.table("assignments"), wh.table("sessions"))


def run_settlement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return settlement_ledger(wh.table("assignments"), wh.table("sessions"))


def run_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all assignment snapshots, folded into a fresh run folder."""
    path = new_run_folder(spark, "assignment_history")
    return keep_assignment_history(spark, Warehouse(spark, data_dir).table("assignments"), path).versions()
