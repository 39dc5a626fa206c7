"""Periodic runs against a plain search that tries every period, on word lists made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from fitledger.llm.periodic_runs import RunRules, find_periodic_runs, longest_runs


def plain_runs(words: list[str], rules: RunRules) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // rules.repetitions + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(rules.words, rules.repetitions * period):
                stretch = words[start : start + length]
                if not any(stretch[d:] == stretch[:-d] for d in range(1, period)):
                    found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_rest(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    lost = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in lost)


def repetitive_texts(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    texts = []
    for _ in range(count):
        words = [str(pick.randrange(pick.choice((1, 2, 3, 9)))) for _ in range(pick.randrange(80))]
        if words and pick.random() < 0.5:
            start = pick.randrange(len(words))
            period = 1 + (len(words) - start) // pick.randrange(3, 9)
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        texts.append(pick.choice((" ", "\n", "\t  ")).join(words))
    return texts


@pytest.mark.parametrize("rules", [RunRules(), RunRules(words=2, repetitions=2), RunRules(words=9, repetitions=3)])
def test_runs_match_a_plain_search(spark, rules):
    texts = [None, "", " \n ", "a " * 5, "a " * 6, "A a A a A a A a", *repetitive_texts(6, 600)]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, runs long").withColumnRenamed("runs", "n")
    for row in find_periodic_runs(rows, rules).collect():
        words = (row.text or "").split()
        expected = plain_runs(words, rules)
        assert [tuple(r) for r in row.runs] == expected, row.text
        assert row.collapsed == plain_rest(words, expected)


def test_words_are_split_at_ascii_space_only(spark):
    rows = spark.createDataFrame([("a\u00a0b " * 7,)], "text string")
    assert [tuple(r) for r in find_periodic_runs(rows).first().runs] == [(0, 7, 1)]


def test_a_very_long_run(spark):
    rows = spark.createDataFrame([("start " + "one two three " * 50_000,)], "text string")
    row = find_periodic_runs(rows).first()
    assert [tuple(r) for r in row.runs] == [(1, 150_000, 3)]
    assert row.collapsed == "start one two three"


def test_longest_run_and_digests(spark):
    texts = {1: "x " + "a b " * 6 + "c " * 12 + "y", 2: "no run here", 3: None}
    got = {r.doc_id: r for r in longest_runs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    first = got[1]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 1, 12, 2, 6000)
    assert first.runs_sha256 == hashlib.sha256(b"1,12,2\n13,12,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x a b c y").hexdigest()
    assert tuple(got[2])[1:6] == (0, None, None, None, None)
    assert got[3].runs_sha256 == got[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_documents(spark):
    assert longest_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
