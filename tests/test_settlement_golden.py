"""Hand-derived settlement and course-bonus results on a five-session example.

Coach c1 is online and full-time; c2 is offline and part-time.  s2 is late on
the period's last second, s3 is absent and assigned to c1 twice, s4 is a late
cancelled class of an unlisted course and s5 starts just after the period.
Coaches, names and employee ids are made up for the test.
"""

from __future__ import annotations

from dataclasses import replace

import pytest

from fitledger.plans import settlement
from fitledger.rules import SETTLEMENT_AS_WRITTEN, SETTLEMENT_CORRECTED

from .helpers import day, table, ts

RULES = replace(SETTLEMENT_AS_WRITTEN, eligible_courses=("K1", "K2"))
CORRECTED = replace(SETTLEMENT_CORRECTED, eligible_courses=("K1", "K2"))


@pytest.fixture()
def inputs(spark):
    sessions = [
        ("s1", "G1", "K1", 2, None, "2019-06-26 00:00:00"),
        ("s2", "G1", "K1", 2, "late", "2019-07-25 23:59:59"),
        ("s3", "G2", "K2", 2, "absent", "2019-07-01 10:00:00"),
        ("s4", "G2", "KX", 1, "late", "2019-07-02 10:00:00"),
        ("s5", "G1", "K1", 2, None, "2019-07-26 00:00:00"),
    ]
    start = {s[0]: ts(s[5]) for s in sessions}
    assigned = [("s1", "c1"), ("s1", "c2"), ("s2", "c1"), ("s3", "c1"), ("s3", "c1"), ("s4", "c1"), ("s5", "c1")]
    rows = [
        {"relation_id": f"r{i}", "session_id": s, "coach_id": c, "start_ts": start[s], "snapshot_date": day("2019-07-24")}
        for i, (s, c) in enumerate(assigned)
    ]
    rows.append({"relation_id": "r9", "session_id": "s2", "coach_id": "c2", "start_ts": start["s2"],
                 "snapshot_date": day("2019-07-23")})
    return {
        "assignments": table(spark, "assignments", rows),
        "sessions": table(spark, "sessions", [
            {"session_id": s, "venue": v, "course_id": c, "status": st, "abnormal_type": a, "start_ts": ts(t)}
            for s, v, c, st, a, t in sessions
        ]),
        "coaches": table(spark, "coaches", [
            {"coach_id": "c1", "nickname": "N1", "name": "Coach One", "occupation_type": "fulltime",
             "region": "R", "employee_id": "E000001", "status": "上线"},
            {"coach_id": "c2", "nickname": "N2", "name": "Coach Two", "occupation_type": "parttime",
             "region": "R", "employee_id": "E000002", "status": "下线"},
        ]),
        "courses": table(spark, "courses", [
            {"course_id": "K1", "course_name": "Alpha"},
            {"course_id": "K2", "course_name": "Beta"},
            {"course_id": "KX", "course_name": "Other"},
        ]),
    }


def _settle(inputs, rules):
    df = settlement.session_settlement(inputs["assignments"], inputs["sessions"], inputs["coaches"], rules)
    return {(r.coach_id, r.venue): (r.session_count, r.abnormal_count, r.net_sessions, r.bonus, r.name)
            for r in df.collect()}


def test_settlement_as_written(inputs):
    assert _settle(inputs, RULES) == {
        ("c1", "all"): (3, 3, 0, 0, "Coach One"),
        ("c1", "G1"): (2, 1, 1, 0, "Coach One"),
        ("c1", "G2"): (1, 2, -1, 0, "Coach One"),
        ("c2", "all"): (1, 0, 1, 0, None),
        ("c2", "G1"): (1, 0, 1, 0, None),
    }


def test_settlement_corrected(inputs):
    assert _settle(inputs, CORRECTED) == {
        ("c1", "all"): (3, 2, 1, 0, "Coach One"),
        ("c1", "G1"): (2, 1, 1, 0, "Coach One"),
        ("c1", "G2"): (1, 1, 0, 0, "Coach One"),
        ("c2", "all"): (1, 0, 1, 0, None),
        ("c2", "G1"): (1, 0, 1, 0, None),
    }


def _course_counts(inputs, courses):
    df = settlement.course_bonus_counts(inputs["assignments"], inputs["sessions"], inputs["coaches"], courses, RULES)
    return sorted((r.course_name or "", r.session_count) for r in df.collect())


def test_course_bonus_counts_without_total_row(inputs):
    assert _course_counts(inputs, inputs["courses"]) == [("", 4), ("Alpha", 2), ("Other", 1)]


def test_course_bonus_counts_with_total_row(spark, inputs):
    courses = inputs["courses"].unionByName(table(spark, "courses", [{"course_id": "all", "course_name": "Total"}]))
    assert _course_counts(inputs, courses) == [("", 1), ("Alpha", 2), ("Other", 1), ("Total", 3)]


def test_course_bonus_counts_corrected(inputs):
    df = settlement.course_bonus_counts_corrected(
        inputs["assignments"], inputs["sessions"], inputs["coaches"], inputs["courses"], CORRECTED
    )
    got = sorted((r.coach_id, r.row_kind, r.course_name or "", r.session_count) for r in df.collect())
    assert got == [("c1", "course", "Alpha", 2), ("c1", "ineligible", "", 2), ("c1", "total", "", 2)]


@pytest.mark.parametrize(
    "occupation,n,bonus",
    [("fulltime", 71, 0), ("fulltime", 72, 12), ("fulltime", 83, 12), ("fulltime", 84, 20),
     ("parttime", 23, 0), ("parttime", 24, 2), ("parttime", 39, 2), ("parttime", 40, 4),
     ("intern", 100, 0), (None, 100, 0)],
)
def test_bonus_tiers(spark, occupation, n, bonus):
    from pyspark.sql import functions as F

    from fitledger.functions import tier_bonus
    df = spark.createDataFrame([(occupation, n)], "occupation string, n long")
    assert df.select(tier_bonus(F.col("n"), F.col("occupation"), RULES.tiers)).first()[0] == bonus


def _one_coach_sessions(spark, abnormal: list):
    sessions = [{"session_id": f"s{i}", "venue": "G", "course_id": "K1", "status": 2, "abnormal_type": a,
                 "start_ts": ts("2019-07-01 10:00:00")} for i, a in enumerate(abnormal)]
    rows = [{"relation_id": f"r{i}", "session_id": f"s{i}", "coach_id": "c1", "start_ts": ts("2019-07-01 10:00:00"),
             "snapshot_date": day("2019-07-24")} for i in range(len(abnormal))]
    coaches = [{"coach_id": "c1", "occupation_type": "fulltime", "status": "上线"}]
    return table(spark, "assignments", rows), table(spark, "sessions", sessions), table(spark, "coaches", coaches)


@pytest.mark.parametrize("kind,net,bonus", [("late", 83, 20), ("absent", 83, 12)])
def test_lateness_is_not_deducted_from_the_bonus(spark, kind, net, bonus):
    a, s, c = _one_coach_sessions(spark, [None] * 83 + [kind])
    row = settlement.session_settlement(a, s, c, RULES).where("venue = 'all'").first()
    assert (row.net_sessions, row.bonus) == (net, bonus)


def test_bonus_on_venue_rows_only_as_written(spark):
    a, s, c = _one_coach_sessions(spark, [None] * 84)
    written = {r.venue: r.bonus for r in settlement.session_settlement(a, s, c, RULES).collect()}
    corrected = {r.venue: r.bonus for r in settlement.session_settlement(a, s, c, CORRECTED).collect()}
    assert written == {"G": 20, "all": 20}
    assert corrected == {"G": 0, "all": 20}


def test_null_venue_is_its_own_group(spark):
    sessions = table(spark, "sessions", [{"session_id": "s1", "venue": None, "status": 2, "start_ts": ts("2019-07-01 00:00:00")}])
    rows = table(spark, "assignments", [{"relation_id": "r", "session_id": "s1", "coach_id": "c1",
                                         "start_ts": ts("2019-07-01 00:00:00"), "snapshot_date": day("2019-07-24")}])
    counts = settlement.attendance_counts(rows, sessions, RULES).collect()
    assert sorted((r.venue or "", r.session_count) for r in counts) == [("", 1), ("all", 1)]
