"""Properties: the settlement equals a brute-force count on generated dirty rows,
ignores row order and partitioning, the bonus never falls as classes rise, and
attaching the user measures keeps the population of the feature table."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitledger.functions import tier_bonus
from fitledger.plans import community, settlement
from fitledger.rules import SETTLEMENT_AS_WRITTEN, SETTLEMENT_CORRECTED

from .helpers import day, table

SNAP = day("2019-07-24")
# generated values are made up for the test; they include repeats, NULLs and near-miss spellings
sessions_st = st.lists(
    st.tuples(
        st.sampled_from(["s1", "s2", "s3", "s4", "s5"]),
        st.sampled_from(["G1", "G2", "all", None, ""]),
        st.sampled_from([2, 2, 1, None]),
        st.sampled_from([None, "late", "absent", "Late", "", "swap"]),
    ),
    max_size=12,
)
assignments_st = st.lists(
    st.tuples(
        st.sampled_from(["s1", "s2", "s3", "s4", "s6"]),
        st.sampled_from(["c1", "c2", "c3"]),
        st.sampled_from(["2019-06-25 23:59:59", "2019-06-26 00:00:00", "2019-07-10 12:00:00",
                         "2019-07-25 23:59:59", "2019-07-26 00:00:00", None]),
        st.sampled_from([SNAP, SNAP, day("2019-07-23")]),
    ),
    max_size=15,
)


def _brute_force(assignments, sessions, dedupe):
    period = [(s, c) for s, c, t, snap in assignments
              if snap == SNAP and t is not None and "2019-06-26" <= t[:10] <= "2019-07-25"]
    finished = [(s, v, a) for s, v, status, a in sessions if status == 2]
    joined = [(c, s, v, a) for s, c in period for fs, v, a in finished if fs == s]
    groups = defaultdict(list)
    for c, s, v, a in joined:
        groups[(c, v)].append((s, a))
        groups[(c, "all")].append((s, a))
    out = {}
    for key, rows in groups.items():
        sessions_seen = {s for s, _ in rows}
        if dedupe:
            abnormal = len({s for s, a in rows if a in ("late", "absent")})
            absent = len({s for s, a in rows if a == "absent"})
        else:
            abnormal = sum(a in ("late", "absent") for _, a in rows)
            absent = sum(a == "absent" for _, a in rows)
        out[key] = (len(sessions_seen), abnormal, absent)
    return out


def _frames(spark, assignments, sessions):
    a = table(spark, "assignments", [
        {"relation_id": f"r{i}", "session_id": s, "coach_id": c,
         "start_ts": None if t is None else dt.datetime.fromisoformat(t), "snapshot_date": snap}
        for i, (s, c, t, snap) in enumerate(assignments)])
    s = table(spark, "sessions", [
        {"session_id": sid, "venue": v, "status": st_, "abnormal_type": ab, "start_ts": dt.datetime(2019, 7, 1)}
        for sid, v, st_, ab in sessions])
    return a, s


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(assignments=assignments_st, sessions=sessions_st)
def test_attendance_equals_brute_force(spark, assignments, sessions):
    a, s = _frames(spark, assignments, sessions)
    for rules, dedupe in ((SETTLEMENT_AS_WRITTEN, False), (SETTLEMENT_CORRECTED, True)):
        got = {(r.coach_id, r.venue): (r.session_count, r.abnormal_count, r.absent_count)
               for r in settlement.attendance_counts(a, s, rules).collect()}
        assert got == _brute_force(assignments, sessions, dedupe)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(assignments=assignments_st, sessions=sessions_st)
def test_settlement_ignores_order_and_partitioning(spark, assignments, sessions):
    a, s = _frames(spark, assignments, sessions)
    c = table(spark, "coaches", [{"coach_id": "c1", "occupation_type": "fulltime", "status": "上线"}])
    base = sorted(map(repr, settlement.session_settlement(a, s, c).collect()))
    shuffled = settlement.session_settlement(
        a.repartition(5).orderBy(F.rand(1)), s.repartition(3).orderBy(F.rand(2)), c.repartition(2)
    )
    assert sorted(map(repr, shuffled.collect())) == base


def test_bonus_never_falls_as_classes_rise(spark):
    df = spark.range(0, 201).crossJoin(
        spark.createDataFrame([("fulltime",), ("parttime",), ("intern",)], "occupation string"))
    rows = df.select("occupation", "id", tier_bonus(F.col("id"), F.col("occupation"), SETTLEMENT_AS_WRITTEN.tiers)
                     .alias("bonus")).collect()
    by_occupation = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.id):
        by_occupation[r.occupation].append(r.bonus)
    for bonuses in by_occupation.values():
        assert bonuses == sorted(bonuses)


def test_measures_keep_the_population(spark, data_root):
    tables = community.load_tables(spark, str(data_root / "sf0.01"))
    features = community.user_feature_table(tables)
    activity = community.post_activity_source(tables["posts"]).aggregate("user_id")
    spine = community.follower_band(tables["user_levels"]).join(activity, "user_id")
    assert features.count() == spine.count()
    assert features.select("user_id", "followers").exceptAll(spine.select("user_id", "followers")).count() == 0
