"""Audience overlaps, pauses of authors, new levels and substitutes against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from pyspark.sql import functions as F

from fitledger.plans.audience import author_audience_overlap, inactive_author_forecast
from fitledger.plans.coaching import substitute_coaches
from fitledger.plans.community_reports import level_reassignment
from fitledger.rules import COMMUNITY_AS_WRITTEN, SketchAccuracy

from .helpers import day, table, ts


def like(user: str, post: str, **other) -> dict:
    return {"user_id": user, "kind": "like", "target_type": "Entry", "target_id": post, "like_count": 1, "snapshot_date": day("2019-08-28")} | other


def test_every_overlap_is_found(spark):
    pick = random.Random(3)
    audiences = {f"a{i:02}": {f"u{pick.randrange(40 * (i % 5), 40 * (i % 5) + 90 + 60 * (i % 3))}" for _ in range(40 + 9 * i)} for i in range(24)}
    for fans in audiences.values():
        fans |= {"everybody's fan", "another"}  # accounts that like all authors
    audiences["few"] = {f"u{i}" for i in range(49)}
    audiences["apart"] = {f"x{i}" for i in range(60)} | {"another"}
    posts = [{"post_id": f"{a}-{n}", "author_id": a} for a in audiences for n in range(3)] * 2
    likes = [like(u, f"{a}-{n}") for a, fans in audiences.items() for u in fans for n in pick.sample(range(3), pick.choice((1, 2)))]
    likes += [like(f"x{i}", "a01-0", **no) for i in range(60) for no in ({"like_count": None}, {"kind": "bookmark"}, {"target_type": "entry"})]
    args = (table(spark, "reactions", likes), table(spark, "posts", posts))
    exact = {}
    for a, b in combinations(sorted(a for a, fans in audiences.items() if len(fans) >= 50), 2):
        either = len(audiences[a] | audiences[b])
        exact[a, b] = len(audiences[a] & audiences[b]) / either, either
    # The summaries are larger than these audiences, so estimates are exact.
    found = {(r.author_a, r.author_b): (r.overlap_estimate, r.reach_estimate) for r in author_audience_overlap(*args).collect()}
    assert found.keys() == {pair for pair, (overlap, _) in exact.items() if overlap >= 0.05} | {p for p in found if 0.04 <= exact[p][0] < 0.05}
    assert 0 < len(found) < len(exact)
    for pair, (overlap, reach) in found.items():
        assert abs(overlap - exact[pair][0]) < 1e-9 and abs(reach - exact[pair][1]) < 1e-6
    rough = author_audience_overlap(*args, accuracy=SketchAccuracy(audience_lg_k=5)).collect()
    assert any(abs(r.overlap_estimate - exact[r.author_a, r.author_b][0]) > 1e-3 for r in rough)  # it is the summaries that are compared


def test_pauses_are_forecast_from_earlier_posts_alone(spark):
    # Made up for the test: authors with an even number post nearly every week, the others rarely.
    pick = random.Random(8)
    start = COMMUNITY_AS_WRITTEN.week.start
    posts = []
    for i in range(300):
        for week in range(-60, 1):
            if pick.random() < (0.9 if i % 2 == 0 else 0.15):
                posts.append({"post_id": f"{i}-{week}", "author_id": f"a{i}", "post_date": start + dt.timedelta(7 * week + pick.randrange(7)), "unmark": 1, "state": 0})
    posts += [{"post_id": "n", "author_id": "undated", "unmark": 1, "state": 0}, {"post_id": "m", "author_id": "new", "post_date": start, "unmark": 1, "state": 0}]
    rows = {r.author_id: r for r in inactive_author_forecast(table(spark, "posts", posts)).collect()}
    earlier = [p for p in posts if p.get("post_date") and p["post_date"] < start]
    assert rows.keys() == {p["author_id"] for p in earlier}
    now = {p["author_id"] for p in posts if p.get("post_date") and start <= p["post_date"]}
    assert all(r.inactive == (a not in now) and 0 <= r.risk <= 1 for a, r in rows.items())
    share = sum(r.inactive for r in rows.values()) / len(rows)
    assert sum((r.risk - r.inactive) ** 2 for r in rows.values()) < 0.6 * len(rows) * share * (1 - share)
    before = inactive_author_forecast(table(spark, "posts", earlier)).collect()
    assert {r.author_id: r.risk for r in before} == {a: r.risk for a, r in rows.items()}
    only = inactive_author_forecast(table(spark, "posts", [{"post_id": "p", "author_id": "a", "post_date": start - dt.timedelta(1), "unmark": 1, "state": 0}]))
    assert [tuple(r) for r in only.collect()] == [("a", 0.5, True)]
    assert inactive_author_forecast(table(spark, "posts", [])).count() == 0


def test_levels_follow_scores(spark):
    pick = random.Random(4)
    rows = [(f"u{pick.randrange(150):03}", pick.choice((1.5, 2.0, 7.25, pick.random())), pick.choice((None, 1, 2, 5))) for _ in range(400)]
    out = level_reassignment(spark.createDataFrame(rows, "user_id string, score double, level int")).collect()
    users = {}
    for user, score, level in rows:
        if level is not None:
            best = users.get(user, (score, level))
            users[user] = max(best[0], score), max(best[1], level)
    order = sorted(users, key=lambda u: (users[u][0], u))
    levels = sorted(level for _, level in users.values())
    expected = {(u, users[u][0], len(order) - i, users[u][1], levels[i]) for i, u in enumerate(order)}
    assert len(out) == len(expected) and set(map(tuple, out)) == expected
    assert level_reassignment(spark.createDataFrame([], "user_id string, score double, level int")).count() == 0


def test_busy_coaches_do_not_step_in(spark):
    taught = {"a": 5, "b": 4, "c": 3, "d": 2, "e": 2, "off": 9}
    sessions, assigned = [], []

    def hold(session: str, coach: str | None, when: str, status: int | None) -> None:
        sessions.append({"session_id": session, "course_id": "K", "venue": "V", "start_ts": ts(when), "status": status})
        if coach:
            assigned.append({"relation_id": session, "session_id": session, "coach_id": coach, "snapshot_date": day("2019-07-25")})

    for coach, classes in taught.items():
        for i in range(classes):
            hold(f"{coach}{i}", coach, f"2019-07-0{i + 1} 09:00", 2)
    hold("next", "a", "2019-07-30 10:00", 0)  # a gives the class itself
    hold("near", "b", "2019-07-30 10:59", None)
    hold("hour", "c", "2019-07-30 11:00", 0)
    hold("gone", "d", "2019-07-30 10:10", 1)
    coaches = [{"coach_id": c, "status": "下线" if c == "off" else "上线"} for c in taught]
    out = substitute_coaches(table(spark, "assignments", assigned * 2), table(spark, "sessions", sessions * 2), table(spark, "coaches", coaches))
    rows = out.where(F.col("session_id") == "next").orderBy("rank").select("rank", "coach_id", "experience").collect()
    assert [tuple(r) for r in rows] == [(1, "c", 3), (2, "d", 2), (3, "e", 2)]
