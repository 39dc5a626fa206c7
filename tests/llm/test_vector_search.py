"""Search graphs against plain versions, and how many distances they take."""

from __future__ import annotations

import numpy as np

from fitledger.llm import vector_search
from fitledger.llm.vector_search import GraphRules, beam_search, build_graph, build_index, robust_prune, search_index


def plain_prune(points, owner, candidates, count, relaxation):
    """The pruning rule for one owner, step by step."""
    left = {int(c): ((points[c] - points[owner]) ** 2).sum() for c in candidates if c >= 0 and c != owner}
    kept = []
    while left and len(kept) < count:
        nearest = min(left, key=left.get)
        kept.append(nearest)
        left = {c: d for c, d in left.items() if relaxation**2 * ((points[c] - points[nearest]) ** 2).sum() > d}
    return kept + [-1] * (count - len(kept))


def test_pruning_again_only_needs_the_new_candidates():
    random = np.random.default_rng(1)
    points = random.normal(size=(80, 4)).astype(np.float32)
    owners = np.arange(30)
    candidates = random.integers(-1, 80, (30, 20))  # with missing and repeated ones, and owners themselves
    once = robust_prune(points, owners, candidates, 6, 1.2)
    assert once.tolist() == [plain_prune(points, o, c, 6, 1.2) for o, c in enumerate(candidates)]
    both = np.concatenate([once, random.integers(-1, 80, (30, 5))], axis=1)
    assert robust_prune(points, owners, both, 6, 1.2, pruned=6).tolist() == [plain_prune(points, o, c, 6, 1.2) for o, c in enumerate(both)]


def plain_walk(points, edges, start, query, width):
    """One query's walk, point by point."""
    far = ((points - query) ** 2).sum(axis=1)
    best, met, followed = [start], {start}, set()
    while waiting := [p for p in best if p not in followed]:
        followed.add(waiting[0])
        ahead = {int(p) for p in edges[waiting[0]] if p >= 0} - met
        met |= ahead
        best = sorted([*best, *ahead], key=lambda p: far[p])[:width]
    return best


def test_walks_match_a_plain_version():
    random = np.random.default_rng(4)
    points, queries = (random.normal(size=(n, 6)).astype(np.float32) for n in (400, 30))
    edges, start = build_graph(points, GraphRules(edges=6, build_beam=8))
    for width in (5, 500):
        near, distance = beam_search(points, edges, start, queries, width)
        got = [n[np.isfinite(d)].tolist() for n, d in zip(near, distance, strict=True)]
        assert got == [plain_walk(points, edges, start, q, width) for q in queries]


def test_a_walk_takes_each_distance_once(monkeypatch):
    points = np.random.default_rng(2).normal(size=(300, 8)).astype(np.float32)
    edges, start = build_graph(points, GraphRules())
    taken = []
    squares = vector_search._squares
    monkeypatch.setattr(vector_search, "_squares", lambda d: taken.append(d.size // d.shape[-1]) or squares(d))
    near, distance = beam_search(points, edges, start, points[:50], 300)
    assert sum(taken) <= 50 * 300
    assert near[:, 0].tolist() == list(range(50)) and np.isfinite(distance).sum() == sum(taken)


def test_search_leaves_out_unusable_rows_and_keeps_repeated_ones(spark):
    v = np.random.default_rng(3).normal(size=(40, 5)).round(3)
    good = [*enumerate(v.tolist()), (3, v[3].tolist()), (50, v[3].tolist()), (7, v[8].tolist())]
    odd = [(60, None), (61, [0.0] * 5), (62, [float("nan")] * 5), (63, [None] * 5), (None, v[0].tolist())]
    index = build_index(spark.createDataFrame(good + odd, "vec_id long, embedding array<double>"))
    assert sorted(r.id for r in index.collect()) == sorted(i for i, _ in good)
    got = search_index(index, index.where("id = 0").select("id", "v"), k=60).orderBy("rank").collect()
    want = sorted((-round(float(np.dot(v[0], x)), 9), i) for i, x in good if i != 0)
    assert [(-round(r.score, 9), r.vec_id) for r in got] == want
