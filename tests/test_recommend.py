"""Recommended authors are new to the user and beat the most popular ones on engagement held out."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from fitledger.operators.numbering import dense_numbers
from fitledger.plans.recommend import RecommendRules, author_recommendations, best_products, run_author_recommendations

SCHEMA = "user_id string, author_id string, posts long"


def test_recommendations_beat_the_most_popular_authors(spark):
    # made up for the test: five circles of users who mostly engage with their own circle's authors
    pick = random.Random(11)
    pairs = set()
    for user in range(200):
        circle = user % 5
        for _ in range(12):
            home = circle if pick.random() < 0.85 else pick.randrange(5)
            pairs.add((f"u{user}", f"a{home}_{pick.randrange(20)}"))
    held = set(pick.sample(sorted(pairs), len(pairs) // 6))
    seen = pairs - held
    rules = RecommendRules(authors=10, factors=8)
    rows = author_recommendations(spark.createDataFrame([(*p, 1) for p in sorted(seen)], SCHEMA), rules).collect()
    found = {(r.user_id, r.author_id) for r in rows}
    assert not found & seen
    assert Counter(r.user_id for r in rows) == {u: 10 for u in {u for u, _ in seen}}
    assert all({r.rank for r in rows if r.user_id == u} == set(range(1, 11)) for u in ("u0", "u77"))
    popular = [a for a, _ in Counter(a for _, a in seen).most_common()]
    usual = {(u, a) for u in {u for u, _ in seen} for a in [a for a in popular if (u, a) not in seen][:10]}
    assert len(found & held) > 1.5 * len(usual & held)


def test_a_user_who_knows_almost_everyone_still_gets_the_rest(spark):
    pairs = [("keen", f"a{i}", 1) for i in range(40)] + [(f"u{i}", f"a{i + 3}", 2) for i in range(40)] + [("a1", "a2", 1)]
    rows = author_recommendations(spark.createDataFrame(pairs, SCHEMA), RecommendRules(factors=4)).collect()
    assert {r.author_id for r in rows if r.user_id == "keen"} == {"a40", "a41", "a42"}
    assert "a1" not in {r.author_id for r in rows if r.user_id == "a1"}


def test_best_products_equal_comparing_all():
    # vectors made up for the test; many are short, so that most users are done early
    draw = np.random.default_rng(3)
    tastes = draw.normal(size=(1500, 6)).astype("float32")
    authors = (draw.normal(size=(7000, 6)) * draw.pareto(2, size=(7000, 1))).astype("float32")
    products = tastes @ authors.T
    known = [np.argsort(-p)[: i % 30].tolist() for i, p in enumerate(products)]
    known[1] = None
    known[2] = list(range(6997))
    lists = pa.array(known, pa.list_(pa.int32()))
    asked = pa.table({"user": pa.array(range(1500), pa.int32()), "features": list(tastes), "known": lists})
    offered = pa.table({"author": pa.array(range(7000), pa.int32()), "features": list(authors)})
    got = {}
    for r in best_products(asked, offered, 5).to_pylist():
        got.setdefault(r["user"], set()).add(r["author"])
    for user, own in enumerate(known):
        products[user, own or []] = -np.inf
    assert got.pop(2) == {6997, 6998, 6999}
    assert got == {u: set(np.argsort(-p)[:5].tolist()) for u, p in enumerate(products) if u != 2}


def test_no_engagement(spark):
    assert author_recommendations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_numbers_have_no_gaps(spark):
    rows = spark.createDataFrame([(f"k{i % 3000}",) for i in range(5000)] + [(None,)], "k string")
    got = dense_numbers(rows, "k", "n").collect()
    assert len({r.k for r in got}) == 3000 and sorted(r.n for r in got) == list(range(3000))


def test_recommendations_of_a_folder(spark, data_root):
    rows = run_author_recommendations(spark, str(data_root / "sf0.001")).collect()
    assert rows and max(r.rank for r in rows) <= 10 and all(r.user_id != r.author_id for r in rows)
