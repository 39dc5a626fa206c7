"""Vector compression against plain k-means over all pairs of parts and entries."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from fitledger.llm.vector_codes import CodeRules, MetricTree, compress_vectors, run_vector_codes

SCHEMA = "vec_id long, embedding array<float>, label string"


def plain_codes(vectors: np.ndarray, rules: CodeRules) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Codes, errors and codebooks of vectors in the order of their ids."""
    steps = np.floor(vectors.astype(np.float64) * rules.scale).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(steps, rules.parts, axis=1):
        book = part[: rules.entries].copy()
        for turn in range(rules.rounds + 1):
            apart = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            if turn < rules.rounds:
                for entry in np.unique(nearest):
                    book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(nearest)
        errors = errors + apart.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), errors, books


def clustered(seed: int, count: int, width: int) -> np.ndarray:
    """Vectors around a few centres, with many ties: components have few values."""
    pick = np.random.default_rng(seed)
    centres = pick.integers(-6, 6, (12, width)) / 64
    return (centres[pick.integers(0, 12, count)] + pick.integers(-2, 3, (count, width)) / 1024).astype(np.float32)


@pytest.mark.parametrize("rules", [CodeRules(), CodeRules(parts=2, entries=7, rounds=6, block_vectors=100, leaf_vectors=3)])
def test_codes_match_plain_k_means(spark, rules):
    vectors = clustered(1, 900, 8)
    order = np.random.default_rng(2).permutation(len(vectors)).tolist()
    rows = spark.createDataFrame([(i, vectors[i].tolist(), "x") for i in order], SCHEMA)
    found = compress_vectors(rows, rules)
    codes, errors, books = plain_codes(vectors, rules)
    assert {r.id: (tuple(r.code), r.error) for r in found.rows.collect()} == {
        i: (tuple(codes[i].tolist()), int(errors[i])) for i in range(len(vectors))
    }
    assert all((a == b).all() for a, b in zip(found.codebooks, books, strict=True))


def test_a_tree_gives_whole_balls_to_their_owner():
    points = np.concatenate([np.arange(200)[:, None] % 5, 10_000 + np.arange(200)[:, None] % 5])
    tree = MetricTree.build(points, leaf=8)
    assert sorted(tree.order.tolist()) == list(range(400))
    nearest, sums, counts = tree.assign(points, np.array([[2], [10_002], [2]]))
    assert counts.tolist() == [200, 200, 0]
    assert sums.ravel().tolist() == [400, 2_000_400, 0]
    assert nearest.tolist() == [0] * 200 + [1] * 200


def test_folder_with_odd_vectors(spark, scratch):
    inf, nan = float("inf"), float("nan")
    good = {1: [0.5, 0.25, 0.0, -0.001], 2: [0.5, 0.25, 0.0, -0.001], 5: [0.0, 0.0, 0.0, 0.0], 7: [-1.0, 2.0, 3.0, 4.0]}
    labels = {1: "a", 2: None, 5: "a", 7: None}
    rows = [(i, v, labels[i]) for i, v in good.items()]
    rows += [(3, None, "a"), (4, [1.0, None, 1.0, 1.0], "a"), (6, [1.0, inf, 1.0, 1.0], None), (8, [nan] * 4, "b"), (9, [1.0, 1.0], "a")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(scratch / "embeddings.parquet"))
    codes, errors, books = plain_codes(np.array(list(good.values())), CodeRules())
    totals = {label: sum(int(e) for i, e in zip(good, errors, strict=True) if labels[i] == label) for label in ("a", None)}
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    assert {tuple(r) for r in run_vector_codes(spark, str(scratch)).collect()} == {
        (i, bytes(codes[k].tolist()).hex(), int(errors[k]), totals[labels[i]], digest) for k, i in enumerate(good)
    }


def test_no_vectors_have_no_codes(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).rows.count() == 0


def test_components_beyond_exact_sums_are_refused(spark):
    with pytest.raises(Exception, match="too large"):
        compress_vectors(spark.createDataFrame([(1, [1e30] * 4, "a")], SCHEMA))
