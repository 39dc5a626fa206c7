"""Every corpus tool and pipeline stage on odd tables: empty ones, nulls, repeated rows, clashing columns.

All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fitledger.llm.language_model import score_texts
from fitledger.llm.near_duplicates import near_duplicates
from fitledger.llm.pieces import encode_texts
from fitledger.llm.private_data import find_private_data, fit_private_data
from fitledger.llm.quality import QualityModel, score_quality
from fitledger.llm.repeated_lines import remove_repeated_lines
from fitledger.llm.secrets import find_secrets, fit_secrets, labelled_samples
from fitledger.llm.vector_duplicates import near_duplicate_vectors

DOCUMENTS = "doc_id long, text string, n_chars int, lang string"


def without_repeats(texts: dict[int, str], window: int = 3) -> dict[int, str]:
    """Line removal by going through all windows in order."""
    seen: set[tuple[str, ...]] = set()
    out = {}
    for i in sorted(texts):
        lines = texts[i].split("\n")
        lost = set()
        for at in range(len(lines) - window + 1):
            run = tuple(lines[at : at + window])
            if run in seen:
                lost.update(range(at, at + window))
            seen.add(run)
        out[i] = "\n".join(line for at, line in enumerate(lines) if at not in lost)
    return out


def test_repeated_lines_match_a_plain_walk(spark):
    pick = random.Random(3)
    texts = {i: "\n".join(pick.choice("abc") for _ in range(pick.randrange(9))) for i in range(60)}
    got = remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == without_repeats(texts)


def test_a_very_long_repeated_text_loses_all_lines(spark):
    long = "\n".join(f"line {i}" for i in range(100_000))
    got = remove_repeated_lines(spark.createDataFrame([(1, long), (2, long + "\nend")], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {1: long, 2: "end"}


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(8)
    texts = {}
    for i in range(0, 120, 4):
        words = [f"w{pick.randrange(50)}" for _ in range(pick.randrange(1, 90))]
        for copy in range(4):
            texts[i + copy] = " ".join(words)
            words[pick.randrange(len(words))] = "other"
    sets = {i: {tuple(t.split()[a : a + 5]) for a in range(max(1, len(t.split()) - 4))} for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in texts}


@pytest.fixture(scope="module")
def clashing(spark):
    """Rows whose other columns have the names of result columns."""
    names = ("removed_lines", "quality_score", "private_data", "secrets", "piece_ids", "component_id", "kept", "score", "label",
             "_row", "_key", "_removed", "_lines", "_whole", "row", "base", "free")
    rows = [(1, "a plain text"), (1, "a plain text"), (None, None), (2, ""), (3, "x" * 300_000)]
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", *[F.lit("mine").alias(n) for n in names])


def tools():
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return {
        "lines": remove_repeated_lines,
        "duplicates": near_duplicates,
        "quality": lambda d: score_quality(d, QualityModel()),
        "personal": lambda d: find_private_data(d, fit_private_data(d)),
        "secrets": lambda d: find_secrets(d, fit_secrets(labelled_samples(d))),
        "pieces": lambda d: encode_texts(d, pieces),
        "language": lambda d: score_texts(d, F.lit(True)),
    }


@pytest.mark.parametrize("name", ["lines", "duplicates", "quality", "personal", "secrets", "pieces", "language"])
def test_tools_keep_every_row_of_odd_tables(clashing, name):
    got = tools()[name](clashing)
    assert len(set(got.columns)) == len(got.columns)
    assert sorted(str(r.doc_id) for r in got.collect()) == ["1", "1", "2", "3", "None"]
    assert tools()[name](clashing.where("false")).count() == 0


def test_no_vectors_have_no_links(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_pipeline_stages_take_odd_and_empty_tables(spark, scratch):
    long = " ".join(f"word{i}" for i in range(40))
    rows = [(1, long), (1, long), (2, long), (None, long), (None, None), (3, None), (4, ""), (5, "write to a.b@c.org")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCUMENTS)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(scratch / "labels.parquet"))
    docs.write.parquet(str(scratch / "documents.parquet"))
    for table in (docs, docs.where("false")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, str(scratch))
            assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in docs.schema], name
        left = {(r.doc_id, r.text) for r in table.collect()}
        if left:
            assert left == {(1, long), (None, long), (None, None), (3, None), (4, ""), (5, "write to [email]")}
        assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, table, str(scratch)).collect()} == {i for i, _ in left}
