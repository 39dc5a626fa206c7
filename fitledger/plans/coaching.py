"""Coaching analyses: abnormality rates, co-taught sessions, venue load, monthly
course sessions, and the current state of sessions and the roster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import month_start
from ..operators import latest_row_per_key
from ..operators.graph import split_join
from ..rules import SETTLEMENT_AS_WRITTEN, SettlementRules
from ..sources import StoredTable, Warehouse, snapshot
from .settlement import active_coaches, finished_sessions, period_assignments

SCHEDULED, CANCELLED = 0, 1  # class statuses


def coach_abnormality_rates(
    assignments: DataFrame, sessions: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN
) -> DataFrame:
    """Per coach, the share of finished period sessions that were late or absent,
    each session counted once (per-session flags first, then per-coach sums)."""
    joined = period_assignments(assignments, rules).select("coach_id", "session_id").join(
        finished_sessions(sessions, rules).select("session_id", "abnormal_type"), "session_id"
    )
    per_session = joined.groupBy("coach_id", "session_id").agg(
        F.max(F.col("abnormal_type") == "late").alias("_late"),
        F.max(F.col("abnormal_type") == "absent").alias("_absent"),
    )
    counts = per_session.groupBy("coach_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("_late").alias("late_sessions"),
        F.count_if("_absent").alias("absent_sessions"),
    )
    return counts.select(
        "coach_id",
        "sessions",
        "late_sessions",
        "absent_sessions",
        (F.col("late_sessions") / F.col("sessions")).alias("late_rate"),
        (F.col("absent_sessions") / F.col("sessions")).alias("absent_rate"),
    )


def co_taught_sessions(assignments: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN) -> DataFrame:
    """Period sessions with two or more distinct coaches, with the sorted coach ids."""
    pairs = period_assignments(assignments, rules).select("session_id", "coach_id").distinct()
    per_session = pairs.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("coaches"), F.sort_array(F.collect_list("coach_id")).alias("coach_ids")
    )
    return per_session.where(F.col("coaches") >= 2)


def venue_daily_load(sessions: DataFrame) -> DataFrame:
    """Per venue and day: sessions, and those finished, cancelled or abnormal; a
    session whose versions disagree counts in every class one of them is in."""
    per_session = sessions.groupBy("venue", F.to_date("start_ts").alias("day"), "session_id").agg(
        F.max(F.col("status") == 2).alias("_finished"),
        F.max(F.col("status") == 1).alias("_cancelled"),
        F.max(F.col("abnormal_type").isin("late", "absent")).alias("_abnormal"),
    )
    return per_session.groupBy("venue", "day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("_finished").alias("finished"),
        F.count_if("_cancelled").alias("cancelled"),
        F.count_if("_abnormal").alias("abnormal"),
    )


def course_monthly_sessions(
    sessions: DataFrame, courses: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN
) -> DataFrame:
    """Finished sessions and distinct venues per course name (every catalogue name) and month."""
    catalogue = courses.select("course_id", "course_name")
    rows = finished_sessions(sessions, rules).join(catalogue, "course_id", "left")
    return rows.groupBy("course_name", month_start(F.to_date("start_ts")).alias("month")).agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("venue").alias("venues")
    )


def _hour_number(time: Column) -> Column:
    return F.datediff(time, F.lit("1970-01-01")) * 24 + F.hour(time)


def substitute_coaches(
    assignments: DataFrame, sessions: DataFrame, coaches: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN, choices: int = 3
) -> DataFrame:
    """For each class scheduled after the pay period, the coaches best placed to step in.

    Coaches of a course and venue are ranked once by the classes they taught there.  A
    coach is busy within an hour of any class assigned to them that isn't cancelled.
    From the places of the busy ones follow the first free places, so classes and coaches
    are never paired."""
    after = F.lit(rules.period.end_exclusive.isoformat()).cast("timestamp_ntz")
    place_key, hour = ["course_id", "venue"], F.expr("INTERVAL 1 HOUR")
    classes = sessions.select("session_id", *place_key, "start_ts", "status")
    assigned = snapshot(assignments, rules.period.end).select("coach_id", "session_id").distinct()
    assigned = assigned.join(active_coaches(coaches, rules).select("coach_id").distinct(), "coach_id")
    held = split_join(assigned, classes, "session_id")
    taught = finished_sessions(held, rules).where("course_id IS NOT NULL AND venue IS NOT NULL").select(*place_key, "coach_id", "session_id").distinct()
    taught = taught.groupBy(*place_key, "coach_id").agg(F.count(F.lit(1)).alias("experience"))
    ranked = taught.withColumn("place", F.row_number().over(Window.partitionBy(*place_key).orderBy(F.desc("experience"), "coach_id")))

    coming = classes.where((F.col("status") == SCHEDULED) & (F.col("start_ts") >= after) & F.col("course_id").isNotNull() & F.col("venue").isNotNull())
    coming = coming.select("session_id", *place_key, "start_ts").distinct()
    times = coming.select(*place_key, "start_ts").distinct()
    busy = held.where(~F.col("status").eqNullSafe(CANCELLED) & (F.col("start_ts") > after - hour)).select("coach_id", F.col("start_ts").alias("busy_ts")).distinct()
    busy = busy.join(ranked, "coach_id").select(*place_key, "place", "busy_ts", F.explode(F.sequence(_hour_number(F.col("busy_ts")) - 1, _hour_number(F.col("busy_ts")) + 1)).alias("hour"))
    met = times.withColumn("hour", _hour_number(F.col("start_ts"))).join(busy, [*place_key, "hour"])
    met = met.where((F.col("busy_ts") > F.col("start_ts") - hour) & (F.col("busy_ts") < F.col("start_ts") + hour))
    taken = met.groupBy(*place_key, "start_ts").agg(F.collect_set("place").alias("taken"))
    taken = times.join(taken, [*place_key, "start_ts"], "left").withColumn("taken", F.coalesce("taken", F.array().cast("array<int>")))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("taken") + choices), "taken"), 1, choices)
    chosen = taken.select(*place_key, "start_ts", F.posexplode(free).alias("before", "place")).join(ranked, [*place_key, "place"])
    rows = coming.join(chosen, [*place_key, "start_ts"])
    return rows.select("session_id", *place_key, "start_ts", (F.col("before") + 1).alias("rank"), "coach_id", "experience")


SESSION_ORDER = ["updated_ts", "status", "abnormal_type", "course_id", "venue", "start_ts"]
ROSTER_ORDER = ["updated_ts", "status", "employee_id", "occupation_type", "nickname", "name", "region"]


def session_current(sessions: DataFrame) -> DataFrame:
    """One row per session: the latest update, ties broken by status, abnormality,
    course and venue (NULL lowest)."""
    return latest_row_per_key(sessions, ["session_id"], SESSION_ORDER)


def coach_roster_current(coaches: DataFrame) -> DataFrame:
    """One row per coach: the latest update, ties broken by status, employee id and
    occupation (NULL lowest)."""
    return latest_row_per_key(coaches, ["coach_id"], ROSTER_ORDER)


def upsert_sessions(spark: SparkSession, table_path: str, sessions: DataFrame) -> DataFrame:
    """Merge session versions into the keyed session table; the later update wins,
    so merging the same input again leaves the table's rows unchanged."""
    return StoredTable(spark, table_path).merge(sessions, session_current)


def upsert_roster(spark: SparkSession, table_path: str, coaches: DataFrame) -> DataFrame:
    """Merge roster rows into the keyed roster table; the later update wins."""
    return StoredTable(spark, table_path).merge(coaches, coach_roster_current)


# ------------------------------------------------------------------ jobs over a warehouse folder


def run_coach_abnormality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return coach_abnormality_rates(wh.table("assignments"), wh.table("sessions"))


def run_co_taught_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_taught_sessions(Warehouse(spark, data_dir).table("assignments"))


def run_venue_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return venue_daily_load(Warehouse(spark, data_dir).table("sessions"))


def run_course_monthly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return course_monthly_sessions(wh.table("sessions"), wh.table("courses"))


def run_substitute_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return substitute_coaches(wh.table("assignments"), wh.table("sessions"), wh.table("coaches"))


def run_session_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_current(Warehouse(spark, data_dir).table("sessions"))


def run_coach_roster_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return coach_roster_current(Warehouse(spark, data_dir).table("coaches"))
