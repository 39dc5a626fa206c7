"""Corpus tools against brute-force versions and round trips, on small tables with odd rows.

All texts, credentials and personal data here are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from fitledger.llm.language_model import score_texts
from fitledger.llm.near_duplicates import near_duplicates
from fitledger.llm.packing import first_fit_decreasing, pack_documents, training_sequences
from fitledger.llm.pieces import PieceCoder, decode_texts, encode_texts
from fitledger.llm.private_data import find_private_data, fit_private_data
from fitledger.llm.quality import fit_quality, score_quality
from fitledger.llm.repeated_lines import remove_repeated_lines
from fitledger.llm.secrets import find_secrets, fit_secrets
from fitledger.llm.vector_duplicates import near_duplicate_vectors
from fitledger.llm.vector_search import build_index, search_index

WORDS = [f"word{i}" for i in range(60)]
LONG = " ".join(WORDS)
ODD = [(None, LONG), (7, None), (8, ""), (9, " \t\n"), (10, "é"), (10, "é")]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, LONG), (2, LONG.upper()), (3, LONG + " more"), (4, " ".join(WORDS[::-1])), *ODD]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, label string")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_group_copies_and_leave_odd_rows(odd):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(odd).collect()}
    assert got == {(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (None, None, True), *((i, i, True) for i in (7, 8, 9, 10))}
    assert near_duplicates(odd.where("false")).count() == 0


def test_vector_links_match_all_pairs(spark):
    base = np.random.default_rng(5).normal(size=(40, 8))
    v = np.concatenate([base, base[:20] + 0.1, base[:3]]).round(3)
    rows = [(i, x.tolist(), i % 2) for i, x in enumerate(v)] + [(100, None, 1), (101, [0.0] * 8, 1), (102, [float("nan")] * 8, 1), (103, v[0].tolist(), None)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(v))[:, None] % 2 == np.arange(len(v)) % 2)
    assert {r.vec_id: r.n_links for r in got} == {i: int(n) - 1 for i, n in enumerate(linked.sum(axis=1))} | {i: 0 for i in range(100, 104)}


def test_search_finds_nine_in_ten_of_the_nearest(spark):
    v = np.random.default_rng(6).normal(size=(600, 16))
    index = build_index(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>"))
    got = {(r.query_id, r.vec_id) for r in search_index(index, index.where("id < 20").select("id", "v"), k=10).collect()}
    scores = v[:20] @ v.T
    scores[np.arange(20), np.arange(20)] = -np.inf
    want = {(q, int(i)) for q in range(20) for i in np.argsort(-scores[q])[:10]}
    assert len(got) == 200 and len(got & want) >= 180


def test_search_finds_equal_vectors(spark):
    base = np.random.default_rng(7).normal(size=(900, 16))
    v = np.concatenate([base, np.repeat(base[:10], 30, axis=0), np.repeat(base[10:11], 500, axis=0)])
    asked = [*range(100), *range(900, 1700, 10)]
    index = build_index(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>"))
    got = search_index(index, index.where(index.id.isin(asked)).select("id", "v"), k=10).collect()
    scores = np.round(v[asked] @ v.T, 9)
    scores[np.arange(len(asked)), asked] = -np.inf
    want = {(q, int(i)) for q, row in zip(asked, scores, strict=True) for i in np.argsort(-row, kind="stable")[:10]}
    assert len(got) == len(want) and len({(r.query_id, r.vec_id) for r in got} & want) >= 0.97 * len(want)


def test_packing_keeps_every_id_once(odd):
    from tokenizers import Tokenizer

    pieces = pack_documents(odd, tokenizer("word_bpe_49k.json")).collect()
    coder = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    want = sorted([*coder.encode(r.text or "", add_special_tokens=False).ids, 2] for r in odd.collect())
    assert sorted(np.frombuffer(p.ids, "<u4").tolist() for p in pieces) == want
    assert training_sequences(pack_documents(odd, tokenizer("word_bpe_49k.json"))).count() == len({p.sequence_id for p in pieces})
    bins, offsets, used = first_fit_decreasing(np.array([5, 6, 3, 4, 2]), 10)
    assert (bins.tolist(), offsets.tolist(), used) == ([1, 0, 1, 0, 1], [0, 0, 5, 6, 8], 2)


def test_pieces_equal_the_vocabularys_own_and_decode(odd):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    coded = encode_texts(odd, tokenizer("piece_bpe_32k.model"))
    for r in decode_texts(coded, tokenizer("piece_bpe_32k.model")).collect():
        assert r.piece_ids == model.encode(r.text or "") and r.decoded == (r.text or "")


def test_ids_are_decoded_a_few_rows_at_a_time(spark, monkeypatch):
    # one batch made up for the test: 2.4 million ids
    coded = spark.createDataFrame([], "doc_id int, piece_ids array<int>")
    monkeypatch.setattr(type(coded), "mapInArrow", lambda _, decode, schema: decode)
    decode = decode_texts(coded, tokenizer("piece_bpe_32k.model"))
    ids = PieceCoder(tokenizer("piece_bpe_32k.model")).encode(" ".join(["word"] * 1200))
    rows = 2_400_000 // len(ids)
    batch = pa.RecordBatch.from_arrays([pa.array(range(rows), pa.int32()), pa.array([ids] * rows, pa.list_(pa.int32()))], names=coded.columns)
    parts = list(decode(iter([batch])))
    assert len(parts) == 3 and all(len(p.column(1).flatten()) <= 1 << 20 for p in parts)
    table = pa.Table.from_batches(parts)
    assert table["doc_id"].to_pylist() == list(range(rows)) and set(table["decoded"].to_pylist()) == {" ".join(["word"] * 1200)}


def test_later_windows_are_removed(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "b\nc"), (4, None), (5, "")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "b\nc", 4: None, 5: ""}


def test_secrets_by_pattern_and_by_randomness(spark):
    samples = [("Q9xLz7TbW2kfP0aVr8mYc3Jd", True), ("zX81kQw0Lp93MvRt7Yb2", True)] * 20 + [(w, False) for w in ("ordinary", "identifier", "customer_name")] * 20
    model = fit_secrets(spark.createDataFrame(samples, "text string, secret boolean"))
    rows = [("é token: abc password = 'abcdef1'",), ("key zX81kQw0Lp93MvRt7Yb2Q9xL",), ("customer_name_identifier",), (None,)]
    got = [[(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(spark.createDataFrame(rows, "text string"), model).collect()]
    assert got == [[("assign", 13, 32)], [("random", 4, 28)], [], []]


def test_personal_data_is_redacted(spark, odd):
    rows = spark.createDataFrame([("mail a.b@c.org, +1 (212) 555-0153 or 10.0.0.256",), (None,)], "text string")
    got = find_private_data(rows, fit_private_data(rows), redact=True).collect()
    assert got[0].text.startswith("mail [email], [phone] or") and got[1].text is None
    assert find_private_data(odd, fit_private_data(odd.where("false"))).count() == odd.count()


def test_quality_without_labels_is_undecided(spark, odd):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert {r.quality_score for r in score_quality(odd, fit_quality(odd, labels)).collect()} == {0.5}


def test_language_model_counts(spark, odd):
    from pyspark.sql import functions as F

    got = {r.doc_id: r for r in score_texts(odd, F.col("doc_id") == 1).collect()}
    assert (got[2].n_tokens, got[2].n_known, got[8].n_tokens) == (61, 61, 1)
    assert got[2].base_score == pytest.approx(61 * np.log10(2 / 123)) and got[2].score > got[2].base_score


def test_language_model_counts_very_frequent_pairs(spark):
    from pyspark.sql import functions as F

    rows = spark.range(2).select(F.col("id").alias("doc_id"), F.expr("repeat('a ', IF(id = 0, 8000000, 1000))").alias("text"))
    got = {r.doc_id: r.score / r.n_tokens for r in score_texts(rows, F.col("doc_id") == 0).collect()}
    assert got[0] == pytest.approx(0, abs=0.001)  # "a" follows "a" nearly always
