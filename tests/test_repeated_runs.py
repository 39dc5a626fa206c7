"""Faults that only show on a second read, row or run."""

from __future__ import annotations

import datetime as dt

import pytest

from fitledger.plans.checks import load_assignment_snapshot, malformed_comment_ids
from fitledger.plans.settlement import coach_bonus_history
from fitledger.sources.tables import SchemaMismatch, Warehouse

from .helpers import table


def test_a_column_that_vanishes_between_reads_fails(spark, scratch):
    coaches = table(spark, "coaches", [{"coach_id": "c1", "occupation_type": "fulltime"}])
    coaches.write.parquet(str(scratch / "coaches.parquet"))
    assert Warehouse(spark, str(scratch)).table("coaches").count() == 1
    coaches.drop("occupation_type").write.mode("overwrite").parquet(str(scratch / "coaches.parquet"))
    with pytest.raises(SchemaMismatch):
        Warehouse(spark, str(scratch)).table("coaches")


def test_an_id_with_a_trailing_newline_is_malformed(spark):
    good = "5d00000000000000000000aa"
    comments = table(spark, "comments", [{"comment_id": i, "snapshot_date": dt.date(2019, 8, 28)} for i in (good, good + "\n")])
    assert [r.comment_id for r in malformed_comment_ids(comments).collect()] == [good + "\n"]


def test_bonus_history_compares_periods_not_roster_rows(spark):
    rows = [("c", "E1", dt.date(2019, m, 25), 1, b) for m, b in ((6, 0), (6, 100), (7, 0), (7, 200))]
    got = coach_bonus_history(spark.createDataFrame(rows, "coach_id string, employee_id string, period_end date, net_sessions long, bonus int"))
    assert sorted((r.period_end.month, r.bonus, r.previous_bonus) for r in got.collect()) == [(6, 0, None), (6, 100, None), (7, 0, 100), (7, 200, 100)]


def test_loading_an_empty_snapshot_gives_zeros(spark, scratch):
    table(spark, "assignments", []).write.parquet(str(scratch / "source"))
    row = load_assignment_snapshot(spark, str(scratch / "source"), str(scratch / "loaded"), dt.date(2019, 7, 24)).first()
    assert (row["rows"], row.sessions, row.null_start) == (0, 0, 0)
