"""What the corpus tools report of a whole folder, column by column, against plain versions.

All texts, labels and personal data here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations
from zlib import crc32

import numpy as np

from fitledger.llm.near_duplicates import run_near_duplicates
from fitledger.llm.pieces import run_pieces
from fitledger.llm.private_data import run_private_data
from fitledger.llm.quality import run_quality
from fitledger.llm.vector_duplicates import VectorRules, _pairs_of_parts, near_duplicate_vectors, run_near_duplicate_vectors
from fitledger.llm.vector_search import run_vector_search


def store(spark, folder, name: str, rows: list[tuple], schema: str) -> str:
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def components(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest id that each one reaches."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_near_duplicates_by_four_words(spark, scratch):
    pick = random.Random(11)
    texts: list[str | None] = [None, "", " \t", "One two", "one TWO", "one two three", "É b c d", "é b c d"]
    for _ in range(25):
        words = [pick.choice("abcdefghijklmnop") + str(pick.randrange(30)) for _ in range(pick.randrange(20, 90))]
        for changes in range(5):
            texts.append(pick.choice((" ", "\n", " \v ")).join(words).upper() if changes == 2 else " ".join(words))
            for _ in range(changes):
                words[pick.randrange(len(words))] = f"new{pick.randrange(99)}"
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]]
    root = components(list(sets), links)
    folder = store(spark, scratch, "documents", list(enumerate(texts)), "doc_id long, text string")
    rows = run_near_duplicates(spark, folder).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert len(links) > 20 and sorted(map(tuple, rows)) == [(i, len(sets[i]), root[i], root[i] == i) for i in sets]


def vectors(seed: int, count: int, width: int) -> np.ndarray:
    """Clustered vectors, some of them repeated."""
    rng = np.random.default_rng(seed)
    v = rng.normal(size=(12, width))[rng.integers(0, 12, count)] + rng.normal(size=(count, width)) * rng.uniform(0.05, 0.6, (count, 1))
    v[count // 2 : count // 2 + 9] = v[:9]
    return v


def test_vector_groups(spark, scratch):
    v = vectors(2, 400, 12)
    labels = [None if i % 40 == 7 else i % 3 for i in range(len(v))]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    links = [(a, b) for a, b in combinations(range(len(v)), 2) if near[a, b] and labels[a] is not None and labels[a] == labels[b]]
    root = components(list(range(len(v))), links)
    degree = np.bincount(np.array(links).ravel(), minlength=len(v))
    rows = [(i, x.tolist(), labels[i]) for i, x in enumerate(v)] + [(900, None, 1), (901, [0.0] * 12, 1), (902, [1.0] * 11 + [float("inf")], 1)]
    folder = store(spark, scratch, "embeddings", rows, "vec_id long, embedding array<double>, label int")
    got = run_near_duplicate_vectors(spark, folder).select("vec_id", "n_links", "component_id", "kept").collect()
    expected = [(i, int(degree[i]), root[i], root[i] == i) for i in range(len(v))] + [(i, 0, i, True) for i in (900, 901, 902)]
    assert len(links) > 100 and sorted(map(tuple, got)) == expected


def test_vectors_are_sent_once_for_each_part_of_their_label(spark):
    v = np.random.default_rng(8).normal(size=(3000, 8))
    v[1500:1700] = v[:200] + 0.05
    rows = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(v)], "vec_id long, embedding array<double>, label int")
    distinct = rows.selectExpr("label", "vec_id AS rep", "1L AS copies", "embedding AS v")
    small = VectorRules(part_components=8000)
    assert _pairs_of_parts(distinct, VectorRules()).count() == 3000 and _pairs_of_parts(distinct, small).count() == 3 * 3000
    whole, cut = (sorted(map(tuple, near_duplicate_vectors(rows, rules).collect())) for rules in (VectorRules(), small))
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    assert whole == cut and [n for _, n, _, _ in whole] == ((unit @ unit.T >= 0.93).sum(axis=1) - 1).tolist()


def test_nearest_of_every_twentieth_vector(spark, scratch):
    v = vectors(4, 600, 16)
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16)]
    got = run_vector_search(spark, store(spark, scratch, "embeddings", rows, "vec_id long, embedding array<double>")).collect()
    found: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert found.keys() == set(range(0, 600, 20))
    hits = 0
    for query, nearest in found.items():
        scores = v @ v[query]
        assert [rank for rank, _, _ in nearest] == list(range(1, 21)) and query not in {i for _, i, _ in nearest}
        assert np.allclose([s for _, _, s in nearest], [scores[i] for _, i, _ in nearest], rtol=1e-12)
        assert nearest == sorted(nearest, key=lambda n: (-n[2], n[1]))
        scores[query] = -np.inf
        hits += len({i for _, i, _ in nearest} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)


def plain_private_data(text: str) -> dict[str, list[tuple[int, int]]]:
    def passes_luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(pattern, text) if holds(m)] for kind, (pattern, holds) in checks.items()}


def test_personal_data_by_pattern(spark, scratch):
    pick = random.Random(6)
    parts = ["ann@ex.org", "b.c@d", "10.0.0.255", "1.2.3.256", "4111 1111 1111 1111", "4111111111111112", "+49 (30) 123-456", "+1 2", "😀", "é", ".", "-", " ", "@", "+", "7", "call", "\n"]
    texts: list[str | None] = [None, "", *["".join(pick.choice(parts) + pick.choice(("", " ")) for _ in range(pick.randrange(1, 25))) for _ in range(600)]]
    folder = store(spark, scratch, "documents", list(enumerate(texts)), "doc_id long, text string")
    rows = run_private_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_private_data(texts[r.doc_id] or "")
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(s) for s in spans.values()], texts[r.doc_id]
        base = [f"{kind}:{a}:{b}" for kind, found in spans.items() for a, b in found]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(",")) | {""}


def test_quality_of_held_out_documents(spark, scratch):
    pick = random.Random(9)
    good = "the river runs slowly past an old mill where people meet to talk about their gardens and the weather".split()
    bad = "click buy now free offer win cash prize best cheap deal http www discount order today limited".split()
    labels = {i: i % 2 for i in range(500)}
    texts = {i: " ".join(pick.choice(good if pick.random() < (0.85 if label else 0.15) else bad) for _ in range(pick.randrange(30, 120))) for i, label in labels.items()}
    folder = store(spark, scratch, "documents", [*texts.items(), (500, None), (501, "")], "doc_id long, text string")

    def scored(marks: dict[int, int]) -> dict:
        store(spark, scratch, "labels", [(i, q, 0) for i, q in marks.items()], "doc_id long, quality int, toxic int")
        return {r.doc_id: r for r in run_quality(spark, folder).collect()}

    rows = scored(labels)
    assert rows.keys() == set(range(502))
    for i, r in rows.items():
        assert r.held_out == (crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    held = [i for i in labels if rows[i].held_out]
    pairs = [(rows[a].score > rows[b].score) for a in held for b in held if labels[a] > labels[b]]
    assert sum(pairs) > 0.95 * len(pairs)
    turned = scored({i: 1 - q if rows[i].held_out else q for i, q in labels.items()})  # held-out labels have no say
    assert all(abs(turned[i].score - rows[i].score) < 1e-9 for i in rows)


def test_pieces_are_decoded_to_the_texts(spark, scratch):
    texts = [None, "", " two  spaces ", "é 😀 \u0007 tab\t", "plain words\nand lines"]
    rows = run_pieces(spark, store(spark, scratch, "documents", list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}
    assert all(r.n_pieces == len(r.piece_ids) for r in rows)
