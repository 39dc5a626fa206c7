"""Class settlement: per-coach class counts, abnormal rows and the tiered class bonus.

Inputs are the assignment snapshot (which coach taught which session), the
current sessions table and the coach roster.  The flow is

    period assignments -> join finished sessions -> label each row with its venue
    and with the coach-total label -> count per (coach, label, session) ->
    count per (coach, label) -> attach roster attributes -> bonus tiers.

Counting first per session and then per coach replaces ``count(distinct ...)``
by two plain hash aggregates: both combine map-side, the first shuffle is keyed
by session (so a coach holding a third of all rows is still spread out), and
only per-session partial counts cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import pay_period_end, tier_bonus, time_in
from ..operators import with_subtotal_label
from ..rules import SETTLEMENT_AS_WRITTEN, SETTLEMENT_CORRECTED, SettlementRules
from ..sources import Warehouse, snapshot

COACH_ATTRIBUTES = ["nickname", "name", "occupation_type", "region", "employee_id"]
ABNORMAL = ("late", "absent")
ABSENT = "absent"


def period_assignments(assignments: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN) -> DataFrame:
    """Assignment rows of the rules' snapshot whose session starts on a day of the pay period.

    Repeated rows stay; a NULL start is out.  The bound is written on the raw
    timestamp (whole first and last day) so it reaches the Parquet scan."""
    rows = snapshot(assignments, rules.snapshot)
    rows = rows.where(time_in(F.col("start_ts"), rules.period.start, rules.period.end_exclusive))
    return rows.select("relation_id", "session_id", "coach_id", "start_ts")


def finished_sessions(sessions: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN) -> DataFrame:
    """Every sessions row with the finished status (versions of a session all stay)."""
    return sessions.where(F.col("status") == rules.finished_status)


def active_coaches(
    coaches: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN, occupation: str | None = None
) -> DataFrame:
    """Roster rows whose status is exactly the online status, optionally of one occupation."""
    cond = F.col("status") == rules.online_status
    if occupation is not None:
        cond = cond & (F.col("occupation_type") == occupation)
    return coaches.where(cond).select("coach_id", *COACH_ATTRIBUTES)


def _session_flags(joined: DataFrame, keys: list[str], dedupe: bool) -> DataFrame:
    """Per ``keys`` (which include the session): abnormal and absent rows, or 0/1
    flags when each abnormal session counts once."""
    abnormal = F.col("abnormal_type").isin(*ABNORMAL)
    absent = F.col("abnormal_type") == ABSENT
    per_session = joined.groupBy(*keys).agg(
        F.count_if(abnormal).alias("abnormal_rows"), F.count_if(absent).alias("absent_rows")
    )
    if dedupe:
        per_session = per_session.select(
            *keys,
            (F.col("abnormal_rows") > 0).cast("long").alias("abnormal_rows"),
            (F.col("absent_rows") > 0).cast("long").alias("absent_rows"),
        )
    return per_session


def _per_coach(per_session: DataFrame, keys: list[str]) -> DataFrame:
    return per_session.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("abnormal_rows").alias("abnormal_count"),
        F.sum("absent_rows").alias("absent_count"),
    )


def attendance_counts(
    assignments: DataFrame, sessions: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN
) -> DataFrame:
    """Per coach and venue, plus the coach total under the total label: distinct finished
    sessions, late-or-absent rows and absent rows in the pay period.

    Repeated rows on either side multiply the abnormal counts unless
    ``rules.dedupe_abnormal`` counts each abnormal session once."""
    joined = period_assignments(assignments, rules).select("coach_id", "session_id").join(
        finished_sessions(sessions, rules).select("session_id", "venue", "abnormal_type"), "session_id"
    )
    labelled = with_subtotal_label(joined, "venue", rules.total_label, "venue_label")
    per_session = _session_flags(labelled, ["coach_id", "venue_label", "session_id"], rules.dedupe_abnormal)
    counts = _per_coach(per_session, ["coach_id", "venue_label"])
    return counts.select(
        "coach_id", F.col("venue_label").alias("venue"), "session_count", "abnormal_count", "absent_count"
    )


def session_settlement(
    assignments: DataFrame,
    sessions: DataFrame,
    coaches: DataFrame,
    rules: SettlementRules = SETTLEMENT_AS_WRITTEN,
) -> DataFrame:
    """Settlement rows per coach and venue plus the coach total, with the class bonus.

    net_sessions deducts late and absent rows; the bonus tier is chosen on the
    sessions minus absent rows only.  Coaches without an online roster row keep
    their counts with NULL attributes and bonus 0; a coach with two online rows
    gets two rows."""
    counts = attendance_counts(assignments, sessions, rules)
    roster = active_coaches(coaches, rules)
    rows = counts.join(roster, "coach_id", "left")
    counted = F.col("session_count") - F.col("absent_count")
    bonus = tier_bonus(counted, F.col("occupation_type"), rules.tiers)
    if rules.bonus_on_total_only:
        bonus = F.when(F.col("venue") == rules.total_label, bonus).otherwise(F.lit(0))
    return rows.select(
        "coach_id",
        "venue",
        "session_count",
        "abnormal_count",
        (F.col("session_count") - F.col("abnormal_count")).alias("net_sessions"),
        bonus.cast("int").alias("bonus"),
        *COACH_ATTRIBUTES,
    )


def eligible_sessions(
    sessions: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN, as_written: bool = True
) -> DataFrame:
    """Session rows the course bonus counts.

    As written, the condition is ``finished and normal and listed course, or late``,
    so every late session qualifies whatever its status or course; read as
    intended it is ``finished and listed course and (normal or late)``."""
    finished = F.col("status") == rules.finished_status
    listed = F.col("course_id").isin(*rules.eligible_courses)
    normal = F.col("abnormal_type").isNull()
    late = F.col("abnormal_type") == "late"
    cond = (finished & normal & listed) | late if as_written else finished & listed & (normal | late)
    return sessions.where(cond).select("session_id", "course_id", "venue", "status", "abnormal_type")


def course_bonus_counts(
    assignments: DataFrame,
    sessions: DataFrame,
    coaches: DataFrame,
    courses: DataFrame,
    rules: SettlementRules = SETTLEMENT_AS_WRITTEN,
) -> DataFrame:
    """Distinct period sessions per active full-time coach's attributes and course name, as written.

    Each eligible session row of an assigned session is counted under its course
    and under the all-courses label; both labels are looked up in the course
    catalogue, so the catalogue row for the label names the eligible total.  An
    assigned session with no eligible row lands in the NULL course name.  Coaches
    sharing all four display attributes merge."""
    coach_rows = active_coaches(coaches, rules, occupation=rules.fulltime).drop("occupation_type")
    assigned = coach_rows.join(period_assignments(assignments, rules).select("coach_id", "session_id"), "coach_id")
    labels = with_subtotal_label(
        eligible_sessions(sessions, rules).select("session_id", "course_id"), "course_id", rules.total_label, "label"
    ).select("session_id", "label")
    catalogue = courses.select(F.col("course_id").alias("label"), "course_name")
    rows = assigned.join(labels, "session_id", "left").join(catalogue, "label", "left")
    keys = ["course_name", "nickname", "name", "region", "employee_id"]
    return rows.groupBy(*keys).agg(F.count_distinct("session_id").alias("session_count"))


def course_bonus_counts_corrected(
    assignments: DataFrame,
    sessions: DataFrame,
    coaches: DataFrame,
    courses: DataFrame,
    rules: SettlementRules = SETTLEMENT_CORRECTED,
) -> DataFrame:
    """Per active full-time coach row: distinct eligible sessions per course name
    (``course``), all eligible sessions (``total``) and the assigned sessions that
    are not eligible (``ineligible``).  Zero counts are not emitted."""
    coach_keys = ["coach_id", "nickname", "name", "region", "employee_id"]
    coach_rows = active_coaches(coaches, rules, occupation=rules.fulltime).select(*coach_keys)
    assigned = coach_rows.join(period_assignments(assignments, rules).select("coach_id", "session_id"), "coach_id")
    eligible = eligible_sessions(sessions, rules, as_written=False).select("session_id", "course_id").distinct()
    catalogue = courses.select("course_id", "course_name")
    named = eligible.join(catalogue, "course_id", "left").select(
        "session_id", "course_name", F.lit(True).alias("_eligible")
    )
    rows = assigned.join(named, "session_id", "left")
    kinds = F.when(
        F.col("_eligible"),
        F.array(
            F.struct(F.lit("course").alias("row_kind"), F.col("course_name").alias("course_name")),
            F.struct(F.lit("total").alias("row_kind"), F.lit(None).cast("string").alias("course_name")),
        ),
    ).otherwise(
        F.array(F.struct(F.lit("ineligible").alias("row_kind"), F.lit(None).cast("string").alias("course_name")))
    )
    exploded = rows.select(*coach_keys, "session_id", F.explode(kinds).alias("k")).select(
        *coach_keys, "session_id", "k.row_kind", "k.course_name"
    )
    counts = exploded.groupBy(*coach_keys, "row_kind", "course_name").agg(
        F.count_distinct("session_id").alias("session_count")
    )
    return counts.select(
        "coach_id", "row_kind", "course_name", "nickname", "name", "region", "employee_id", "session_count"
    )


def settlement_by_pay_period(
    assignments: DataFrame,
    sessions: DataFrame,
    coaches: DataFrame,
    rules: SettlementRules = SETTLEMENT_AS_WRITTEN,
    close_day: int = 25,
) -> DataFrame:
    """Coach totals for every pay period found in one assignment snapshot.

    Periods run from the day after ``close_day`` to ``close_day`` of the next
    month; each row carries its period's closing date."""
    rows = snapshot(assignments, rules.snapshot).where(F.col("start_ts").isNotNull())
    rows = rows.select("coach_id", "session_id", pay_period_end(F.to_date("start_ts"), close_day).alias("period_end"))
    joined = rows.join(finished_sessions(sessions, rules).select("session_id", "abnormal_type"), "session_id")
    per_session = _session_flags(joined, ["period_end", "coach_id", "session_id"], rules.dedupe_abnormal)
    counts = _per_coach(per_session, ["period_end", "coach_id"])
    roster = active_coaches(coaches, rules).select("coach_id", "employee_id", "occupation_type")
    out = counts.join(roster, "coach_id", "left")
    counted = F.col("session_count") - F.col("absent_count")
    return out.select(
        "period_end",
        "coach_id",
        "employee_id",
        "occupation_type",
        "session_count",
        "abnormal_count",
        (F.col("session_count") - F.col("abnormal_count")).alias("net_sessions"),
        tier_bonus(counted, F.col("occupation_type"), rules.tiers).alias("bonus"),
    )


def regional_bonus_totals(settlement: DataFrame, rules: SettlementRules = SETTLEMENT_CORRECTED) -> DataFrame:
    """Per region and occupation: coaches settled, coaches in the upper and lower
    tier of their occupation, and the bonus paid, over the coach-total rows."""
    totals = settlement.where(F.col("venue") == rules.total_label)
    by_occupation: dict[str, list[int]] = {}
    for tier in sorted(rules.tiers, key=lambda t: -t.min_sessions):
        by_occupation.setdefault(tier.occupation, []).append(tier.bonus)
    upper = [bonuses[0] for bonuses in by_occupation.values()]
    lower = [bonuses[1] for bonuses in by_occupation.values() if len(bonuses) > 1]
    return totals.groupBy("region", "occupation_type").agg(
        F.count(F.lit(1)).alias("coaches"),
        F.count_if(F.col("bonus").isin(*upper)).alias("upper_tier"),
        F.count_if(F.col("bonus").isin(*lower)).alias("lower_tier"),
        F.sum(F.col("bonus").cast("long")).alias("bonus_total"),
    )


def coach_bonus_history(per_period: DataFrame) -> DataFrame:
    """Per coach roster row and pay period: net sessions, bonus, the previous
    period's bonus and the change.  Each window holds one coach's periods, so its
    size is bounded by the number of periods, not by the data volume.

    Several roster rows of a coach under one employee id are each compared with
    the greatest bonus of the latest earlier period, never with one another."""
    earlier = Window.partitionBy("coach_id", "employee_id").orderBy(F.unix_date("period_end")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    previous = F.max(F.struct("period_end", "bonus")).over(earlier)["bonus"]
    return per_period.select(
        "coach_id",
        "employee_id",
        "period_end",
        "net_sessions",
        "bonus",
        previous.alias("previous_bonus"),
        (F.col("bonus") - previous).alias("bonus_change"),
    )


# ---------------------------------------------------------------- jobs over a warehouse folder


def run_period_assignments(spark: SparkSession, data_dir: str, rules: SettlementRules = SETTLEMENT_AS_WRITTEN):
    return period_assignments(Warehouse(spark, data_dir).table("assignments"), rules)


def run_attendance_counts(spark: SparkSession, data_dir: str, rules: SettlementRules = SETTLEMENT_AS_WRITTEN):
    wh = Warehouse(spark, data_dir)
    return attendance_counts(wh.table("assignments"), wh.table("sessions"), rules)


def run_active_coaches(spark: SparkSession, data_dir: str, rules: SettlementRules = SETTLEMENT_AS_WRITTEN):
    return active_coaches(Warehouse(spark, data_dir).table("coaches"), rules)


def run_session_settlement(spark: SparkSession, data_dir: str, rules: SettlementRules = SETTLEMENT_AS_WRITTEN):
    wh = Warehouse(spark, data_dir)
    return session_settlement(wh.table("assignments"), wh.table("sessions"), wh.table("coaches"), rules)


def run_session_settlement_corrected(spark: SparkSession, data_dir: str):
    return run_session_settlement(spark, data_dir, SETTLEMENT_CORRECTED)


def run_eligible_sessions(spark: SparkSession, data_dir: str, rules: SettlementRules = SETTLEMENT_AS_WRITTEN):
    return eligible_sessions(Warehouse(spark, data_dir).table("sessions"), rules, as_written=True)


def run_eligible_sessions_corrected(spark: SparkSession, data_dir: str):
    return eligible_sessions(Warehouse(spark, data_dir).table("sessions"), SETTLEMENT_CORRECTED, as_written=False)


def run_course_bonus_counts(spark: SparkSession, data_dir: str, rules: SettlementRules = SETTLEMENT_AS_WRITTEN):
    wh = Warehouse(spark, data_dir)
    return course_bonus_counts(
        wh.table("assignments"), wh.table("sessions"), wh.table("coaches"), wh.table("courses"), rules
    )


def run_course_bonus_counts_corrected(spark: SparkSession, data_dir: str):
    wh = Warehouse(spark, data_dir)
    return course_bonus_counts_corrected(
        wh.table("assignments"), wh.table("sessions"), wh.table("coaches"), wh.table("courses")
    )


def run_settlement_by_pay_period(spark: SparkSession, data_dir: str, rules: SettlementRules = SETTLEMENT_AS_WRITTEN):
    wh = Warehouse(spark, data_dir)
    return settlement_by_pay_period(wh.table("assignments"), wh.table("sessions"), wh.table("coaches"), rules)


def run_settlement_by_pay_period_corrected(spark: SparkSession, data_dir: str):
    """Coach totals per pay period with abnormal sessions counted once."""
    return run_settlement_by_pay_period(spark, data_dir, SETTLEMENT_CORRECTED)


def run_coach_bonus_history(spark: SparkSession, data_dir: str, rules: SettlementRules = SETTLEMENT_AS_WRITTEN):
    return coach_bonus_history(run_settlement_by_pay_period(spark, data_dir, rules))


def run_regional_bonus_totals(spark: SparkSession, data_dir: str, rules: SettlementRules = SETTLEMENT_CORRECTED):
    return regional_bonus_totals(run_session_settlement(spark, data_dir, rules), rules)
