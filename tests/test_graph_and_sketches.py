"""Graph operators against brute force, sketches against exact counts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitledger.operators import graph
from fitledger.sources import cut_lineage
from fitledger.operators.graph import connected_components, pagerank
from fitledger.operators.topk import top_k_per_group
from fitledger.plans import community, sketches
from fitledger.sources import Warehouse


def test_components_match_union_find(spark):
    # memberships made up for the test: (coach, session)
    links = [("a", "s1"), ("b", "s1"), ("b", "s2"), ("c", "s2"), ("d", "s3"), ("e", "s4"), ("f", "s4"),
             ("g", "s5"), ("c", "s6"), ("h", "s6")]
    df = spark.createDataFrame(links, "coach_id string, session_id string")
    got = {r.coach_id: (r.component_id, r.component_size) for r in connected_components(df, "coach_id", "session_id").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_session = {}
    for coach, session in links:
        find(coach)
        if session in by_session:
            ra, rb = find(coach), find(by_session[session])
            parent[max(ra, rb)] = min(ra, rb)
        by_session.setdefault(session, coach)
    roots = {c: find(c) for c in parent}
    sizes = {r: sum(1 for v in roots.values() if v == r) for r in set(roots.values())}
    assert got == {c: (r, sizes[r]) for c, r in roots.items()}


def test_pagerank_matches_power_iteration(spark):
    # a small weighted graph made up for the test, with a dangling node "d"
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 1), ("c", "d", 3), ("e", "a", 1)]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    nodes = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = m @ np.divide(r, out, out=np.zeros_like(r), where=out > 0)
        r = 0.15 / len(nodes) + 0.85 * (flow + dangling / len(nodes))
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for n in nodes:
        assert got[n] == pytest.approx(r[idx[n]], abs=1e-10)


def test_top_k_per_group_equals_full_ranking(spark):
    rows = [(g, f"u{i:03d}", float((i * 37) % 101)) for g in ("x", "y") for i in range(300)]
    df = spark.createDataFrame(rows, "level string, user_id string, score double")
    order = [F.desc("score"), F.asc("user_id")]
    got = sorted(tuple(r) for r in top_k_per_group(df, ["level"], order, 10, F.col("user_id"), 16).select(
        "level", "rank", "user_id").collect())
    expected = []
    for g in ("x", "y"):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        expected += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(expected)


def test_distinct_likers_within_five_percent(spark, data_root):
    source = str(data_root / "sf0.01")
    est = {r.target_id: r.likers_estimate for r in sketches.run_approx_distinct_likers(spark, source).collect()}
    likes = Warehouse(spark, source).table("reactions").where("snapshot_date = date'2019-08-28' and kind = 'like'")
    exact = {r.target_id: r.n for r in likes.groupBy("target_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_daily_users_within_three_percent(spark, data_root):
    source = str(data_root / "sf0.01")
    est = {r.day: r.users_estimate for r in sketches.run_approx_daily_active_users(spark, source).collect()}
    wh = Warehouse(spark, source)
    reacted = wh.table("reactions").where("snapshot_date = date'2019-08-28' and created_ts is not null").select(
        F.to_date("created_ts").alias("day"), "user_id")
    commented = community.comment_times(wh.table("comments")).where("created_ts is not null").select(
        F.to_date("created_ts").alias("day"), F.col("author_id").alias("user_id"))
    exact = {r.day: r.n for r in reacted.union(commented).groupBy("day").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.03 * exact[k] for k in exact)


def test_score_deciles_by_rank(spark, data_root):
    source = str(data_root / "sf0.01")
    scores = sorted(r.score for r in community.run_community_score(spark, source).collect() if r.score is not None)
    n = len(scores)
    for row in sketches.run_approx_score_quantiles(spark, source).collect():
        ranks = [i + 1 for i, s in enumerate(scores) if s == row.score]
        assert ranks and min(abs(k - row.q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_reactors_threshold(spark, data_root):
    source = str(data_root / "sf0.01")
    got = {r.user_id: r.rows_estimate for r in sketches.run_heavy_reactors(spark, source).collect()}
    rows = Warehouse(spark, source).table("reactions").where("snapshot_date = date'2019-08-28'")
    total = rows.count()
    counts = {r.user_id: r["count"] for r in rows.groupBy("user_id").count().collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * total} <= got.keys()
    assert all(counts[u] >= 0.009 * total and abs(got[u] - counts[u]) <= 0.001 * total for u in got)


def test_components_of_a_long_chain_converge_quickly(spark):
    # a path of 400 coaches made up for the test: coach k and k+1 share session k
    links = [(f"c{k:04d}", f"s{k:04d}") for k in range(400)] + [(f"c{k + 1:04d}", f"s{k:04d}") for k in range(399)]
    df = spark.createDataFrame(links, "coach_id string, session_id string")
    rows = connected_components(df, "coach_id", "session_id").collect()
    assert {(r.component_id, r.component_size) for r in rows} == {("c0000", 400)}
    assert len(rows) == 400


def test_ranks_that_do_not_converge_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1)], "src string, dst string, weight long")
    with pytest.raises(RuntimeError, match="converge"):
        pagerank(edges, max_iterations=2)


def test_ranks_are_never_broadcast(spark, monkeypatch):
    plans = []

    def stored(df):
        if "_old" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(graph, "cut_lineage", stored)
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("c", "d", 1)], "src string, dst string, weight long")
    ranks = {r.node: r.rank for r in graph.pagerank(edges, tolerance=1e-3).collect()}
    assert ranks.keys() == set("abcd") and abs(sum(ranks.values()) - 1) < 1e-9
    assert plans and not [p for p in plans if "Broadcast" in p]
