"""Jobs that compute a report and store it.

Reports for a period or week are written as that period's partition of an
output table and replace it when rerun; quarantines replace their own
partition; current-state tables are merged as a new version of a keyed table.
Every job takes its input folder, output location and rules as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .plans import checks, coaching, community, community_reports, settlement
from .rules import (
    COMMUNITY_AS_WRITTEN,
    SETTLEMENT_AS_WRITTEN,
    SETTLEMENT_CORRECTED,
    CommunityRules,
    SettlementRules,
)
from .sources import StoredTable, Warehouse, snapshot, write_partition, write_partitions
from .sources.tables import table_path


def publish_session_settlement(
    spark: SparkSession, data_dir: str, out: str, rules: SettlementRules = SETTLEMENT_AS_WRITTEN
) -> DataFrame:
    """Write the settlement as the ``period_end`` partition of ``out``."""
    df = settlement.run_session_settlement(spark, data_dir, rules)
    write_partition(df, out, "period_end", rules.period.end)
    return df


def publish_session_settlement_corrected(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the corrected settlement as the ``period_end`` partition of ``out``."""
    return publish_session_settlement(spark, data_dir, out, SETTLEMENT_CORRECTED)


def publish_course_bonus_counts(
    spark: SparkSession, data_dir: str, out: str, rules: SettlementRules = SETTLEMENT_AS_WRITTEN
) -> DataFrame:
    """Write the course bonus counts as the ``period_end`` partition of ``out``."""
    df = settlement.run_course_bonus_counts(spark, data_dir, rules)
    write_partition(df, out, "period_end", rules.period.end)
    return df


def publish_settlement_by_pay_period(
    spark: SparkSession, data_dir: str, out: str, rules: SettlementRules = SETTLEMENT_AS_WRITTEN
) -> DataFrame:
    """Write one partition per pay period found, replacing each of them."""
    df = settlement.run_settlement_by_pay_period(spark, data_dir, rules)
    write_partitions(df, out, "period_end")
    return df


def publish_user_feature_table(
    spark: SparkSession, data_dir: str, out: str, rules: CommunityRules = COMMUNITY_AS_WRITTEN
) -> DataFrame:
    """Write the feature table as the ``week_end`` partition of ``out``."""
    df = community.run_user_feature_table(spark, data_dir, rules)
    write_partition(df, out, "week_end", rules.week.end)
    return df


def publish_community_score(
    spark: SparkSession, data_dir: str, out: str, rules: CommunityRules = COMMUNITY_AS_WRITTEN
) -> DataFrame:
    """Write the ranked score as the ``week_end`` partition; files follow rank order."""
    df = community.run_community_score(spark, data_dir, rules)
    write_partition(df, out, "week_end", rules.week.end)
    return df


def quarantine_malformed_comment_ids(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Replace the quarantine table at ``out`` with the malformed comment ids."""
    df = checks.run_malformed_comment_ids(spark, data_dir)
    df.write.mode("overwrite").parquet(out)
    return df


def quarantine_assignment_starts(
    spark: SparkSession, data_dir: str, out: str, rules: SettlementRules = SETTLEMENT_AS_WRITTEN
) -> DataFrame:
    """Write failing assignment rows as the snapshot's partition of the quarantine at ``out``."""
    wh = Warehouse(spark, data_dir)
    df = checks.assignment_start_check(wh.table("assignments"), wh.table("sessions"), rules)
    write_partition(df, out, "snapshot_date", rules.snapshot)
    return df


def merge_session_table(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Merge the sessions table into the keyed session table at ``out``."""
    return coaching.upsert_sessions(spark, out, Warehouse(spark, data_dir).table("sessions"))


def merge_roster_table(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Merge the roster into the keyed roster table at ``out``."""
    return coaching.upsert_roster(spark, out, Warehouse(spark, data_dir).table("coaches"))


def merge_member_levels(spark: SparkSession, data_dir: str, out: str, day: dt.date | None = None) -> DataFrame:
    """Fold level snapshots (all of them, or only ``day``) into the keyed member
    table; a newer snapshot of a user replaces an older one and re-merging a
    snapshot changes nothing."""
    levels = Warehouse(spark, data_dir).table("user_levels")
    if day is not None:
        levels = snapshot(levels, day)
    rows = levels.select("user_id", "user_name", "level", "followers", "snapshot_date")
    return StoredTable(spark, out).merge(rows, community_reports.member_level_current)


def load_assignments(
    spark: SparkSession, data_dir: str, out: str, rules: SettlementRules = SETTLEMENT_AS_WRITTEN
) -> DataFrame:
    """Check and load the rules' assignment snapshot into the table at ``out``."""
    return checks.load_assignment_snapshot(spark, table_path(data_dir, "assignments"), out, rules.snapshot)


JOBS = {
    "session_settlement": publish_session_settlement,
    "session_settlement_corrected": publish_session_settlement_corrected,
    "course_bonus_counts": publish_course_bonus_counts,
    "settlement_by_pay_period": publish_settlement_by_pay_period,
    "user_feature_table": publish_user_feature_table,
    "community_score": publish_community_score,
    "malformed_comment_ids": quarantine_malformed_comment_ids,
    "assignment_start_check": quarantine_assignment_starts,
    "session_current": merge_session_table,
    "coach_roster_current": merge_roster_table,
    "member_level_current": merge_member_levels,
    "assignment_snapshot_load": load_assignments,
}
