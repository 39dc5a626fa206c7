"""Stored outputs: partitions replaced on rerun, keyed merges idempotent, schema checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fitledger import publish
from fitledger.plans import checks, coaching, community_reports
from fitledger.sources import SchemaMismatch, StoredTable, Warehouse, write_partition

from .helpers import normalise, table


def test_period_partition_is_replaced_on_rerun(spark, data_root, scratch):
    source, out = str(data_root / "sf0.001"), str(scratch / "settlement")
    other = spark.createDataFrame([("x",)], "coach_id string")
    write_partition(other, out, "period_end", dt.date(2019, 6, 25))
    first = publish.publish_session_settlement(spark, source, out).count()
    publish.publish_session_settlement(spark, source, out)
    stored = spark.read.parquet(out)
    assert stored.where("period_end = date'2019-07-25'").count() == first
    assert stored.where("period_end = date'2019-06-25'").count() == 1


def test_versioned_merge_keeps_the_later_update(spark, scratch):
    def rows(items):
        return table(spark, "sessions", [
            {"session_id": s, "status": st, "abnormal_type": a, "updated_ts": dt.datetime(2019, 7, d),
             "start_ts": dt.datetime(2019, 7, 1)} for s, st, a, d in items])

    path = str(scratch / "sessions")
    coaching.upsert_sessions(spark, path, rows([("s1", 0, None, 1), ("s2", 2, None, 1)]))
    merged = coaching.upsert_sessions(spark, path, rows([("s1", 2, "late", 3), ("s2", 1, None, 1)]))
    again = coaching.upsert_sessions(spark, path, rows([("s1", 2, "late", 3), ("s2", 1, None, 1)]))
    got = sorted((r.session_id, r.status, r.abnormal_type) for r in merged.collect())
    assert got == [("s1", 2, "late"), ("s2", 2, None)]  # tie on updated_ts: greater status wins
    assert normalise(again.collect()) == normalise(merged.collect())
    assert StoredTable(spark, path).latest_version() == 2


def test_member_levels_merge_is_idempotent(spark, data_root, scratch):
    source, out = str(data_root / "sf0.001"), str(scratch / "members")
    first = publish.merge_member_levels(spark, source, out)
    second = publish.merge_member_levels(spark, source, out)
    assert normalise(first.collect()) == normalise(second.collect())


def test_assignment_load_checks_schema_and_keeps_other_snapshots(spark, data_root, scratch):
    source = str(data_root / "sf0.001" / "assignments.parquet")
    out = str(scratch / "assignments")
    first = checks.load_assignment_snapshot(spark, source, out, dt.date(2019, 7, 23)).first()
    stats = checks.load_assignment_snapshot(spark, source, out, dt.date(2019, 7, 24)).first()
    again = checks.load_assignment_snapshot(spark, source, out, dt.date(2019, 7, 24)).first()
    assert stats == again
    stored = spark.read.parquet(out)
    assert stored.where("snapshot_date = date'2019-07-23'").count() == first.rows
    expected = Warehouse(spark, str(data_root / "sf0.001")).table("assignments").where(
        "snapshot_date = date'2019-07-24'").count()
    assert stats.rows == expected

    bad = spark.read.parquet(source).withColumn("start_ts", F.col("start_ts").cast("string"))
    bad_path = str(scratch / "bad")
    bad.write.parquet(bad_path)
    with pytest.raises(SchemaMismatch):
        checks.load_assignment_snapshot(spark, bad_path, str(scratch / "never"), dt.date(2019, 7, 24))


def test_empty_snapshot_gives_zeros(spark, data_root):
    rows = Warehouse(spark, str(data_root / "sf0.001")).table("assignments")
    stats = checks.assignment_snapshot_stats(rows, dt.date(2000, 1, 1)).first()
    assert tuple(stats)[1:] == (0, 0, 0, 0, 0)


def test_missing_column_is_rejected(spark, scratch):
    spark.createDataFrame([("a",)], "coach_id string").write.parquet(str(scratch / "coaches.parquet"))
    with pytest.raises(SchemaMismatch, match="coaches.nickname: missing"):
        Warehouse(spark, str(scratch)).table("coaches")


def test_member_levels_merge_one_snapshot_at_a_time(spark, data_root, scratch):
    source, out = str(data_root / "sf0.001"), str(scratch / "members_incremental")
    publish.merge_member_levels(spark, source, out, dt.date(2019, 8, 18))
    merged = publish.merge_member_levels(spark, source, out, dt.date(2019, 8, 19))
    again = publish.merge_member_levels(spark, source, out, dt.date(2019, 8, 19))
    older = publish.merge_member_levels(spark, source, out, dt.date(2019, 8, 18))
    everything = community_reports.run_member_level_current(spark, source)
    assert normalise(merged.collect()) == normalise(everything.collect())
    assert normalise(again.collect()) == normalise(merged.collect()) == normalise(older.collect())


def test_per_period_partitions_are_replaced(spark, data_root, scratch):
    source, out = str(data_root / "sf0.001"), str(scratch / "periods")
    computed = publish.publish_settlement_by_pay_period(spark, source, out)
    publish.publish_settlement_by_pay_period(spark, source, out)
    stored = spark.read.parquet(out)
    per_period = sorted(tuple(r) for r in computed.groupBy("period_end").count().collect())
    assert per_period and sorted(tuple(r) for r in stored.groupBy("period_end").count().collect()) == per_period


def test_quarantines_replace_their_rows(spark, data_root, scratch):
    source = str(data_root / "sf0.01")
    ids = publish.quarantine_malformed_comment_ids(spark, source, str(scratch / "bad_ids")).count()
    publish.quarantine_malformed_comment_ids(spark, source, str(scratch / "bad_ids"))
    assert spark.read.parquet(str(scratch / "bad_ids")).count() == ids
    starts = publish.quarantine_assignment_starts(spark, source, str(scratch / "bad_starts")).count()
    publish.quarantine_assignment_starts(spark, source, str(scratch / "bad_starts"))
    stored = spark.read.parquet(str(scratch / "bad_starts"))
    assert stored.count() == starts
    assert {r.snapshot_date for r in stored.select("snapshot_date").distinct().collect()} <= {dt.date(2019, 7, 24)}


def test_roster_merge_is_idempotent(spark, data_root, scratch):
    source, out = str(data_root / "odd"), str(scratch / "roster")
    first = publish.merge_roster_table(spark, source, out)
    second = publish.merge_roster_table(spark, source, out)
    assert normalise(first.collect()) == normalise(second.collect())
    assert first.count() == first.select("coach_id").distinct().count()
