"""Secret scans and text probabilities against plain versions.  All texts and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fitledger.llm.language_model import run_language_model, score_texts
from fitledger.llm.secrets import find_secrets, fit_secrets, fixed_samples, run_secrets

ASSIGN = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def plain_base(text: str) -> list[tuple[int, int, int, str]]:
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(ASSIGN, text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def secret_texts(count: int) -> list[str]:
    pick = random.Random(9)
    parts = ["password", "Secret", "api_key", "=", ": ", '"', "AKIA", "A1B2C3D4E5F6G7H8", "0123456789abcdef", "xY9", " ", "\n", "é🎉", "word", "-", "."]
    return ["".join(pick.choice(parts) for _ in range(pick.randrange(30))) for _ in range(count)]


def test_pattern_secrets_match_a_plain_scan(spark, scratch):
    texts = dict(enumerate([None, "", *secret_texts(1500)]))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(scratch / "documents.parquet"))
    for row in run_secrets(spark, str(scratch)).collect():
        expected = plain_base(texts[row.doc_id] or "")
        counts = Counter(kind for *_, kind in expected)
        assert (row.n_assign, row.n_access, row.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        written = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in expected)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        spans = [s.split(":") for s in row.spans.split(",") if s]
        assert [s for s in spans if s[0] != "random"] == [s.split(":") for s in written.split(",") if s]
        for _, start, end in (s for s in spans if s[0] == "random"):
            assert all(int(end) <= a or b <= int(start) for a, _, b, _ in expected)


def test_random_strings_are_found_without_credentials_around(spark):
    pick = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = [("see " + "".join(pick.choice(letters) for _ in range(32)) + " there", True) for _ in range(200)]
    texts += [(w, False) for w in ("customer_account_number_list", "getUserAccountBalanceHistory", "internationalisation-of-things")]
    found = find_secrets(spark.createDataFrame(texts, "text string, random boolean"), fit_secrets(fixed_samples(spark)))
    counts = Counter((r.random, len(r.secrets)) for r in found.collect())
    assert counts[True, 1] >= 190 and counts[False, 0] == 3


def test_a_long_list_of_checksums(spark):
    text = "\n".join(hashlib.sha1(str(i).encode()).hexdigest() for i in range(30_000))
    found = find_secrets(spark.createDataFrame([(text,)], "text string"), fit_secrets(fixed_samples(spark))).first().secrets
    assert [(s.start, s.end) for s in found] == [(41 * i, 41 * i + 40) for i in range(30_000)]


def test_each_pattern_marks_a_text_once(spark):
    texts = spark.createDataFrame([("some text",)], "text string")
    found = find_secrets(texts, fit_secrets(fixed_samples(spark)))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 7  # three kinds, and four steps to long runs outside of these


def test_keywords_count_in_any_case_and_marks_are_text(spark):
    texts = [None, "", "PassWord=abcdef", "APIKEY: abcdef", "api_Key:abcde", "\x01\x03 SECRET=abcdef \x02", "pass word=abcdef", "tokens=abcdef"]
    found = find_secrets(spark.createDataFrame([(t,) for t in texts], "text string"), fit_secrets(fixed_samples(spark))).collect()
    spans = {r.text: [(s.start, s.end, s.kind) for s in r.secrets] for r in found}
    assert spans == {t: [(start, end, kind) for start, _, end, kind in plain_base(t or "")] for t in texts}
    assert sum(map(len, spans.values())) == 3


def words_of(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().lower().split()] + ["\n"]


def plain_model(texts: list[str | None], prior: float = 100.0):
    """Probabilities of single words and of words after another one."""
    tokens = [words_of(t) for t in texts]
    single = Counter(w for t in tokens for w in t)
    pairs = Counter(p for t in tokens for p in zip(["\n", *t], t))
    total = sum(single.values()) + len(single) + 1

    def one(word: str) -> float:
        return (single[word] + 1) / total

    def after(before: str, word: str) -> float:
        return (pairs[before, word] + prior * one(word)) / (single[before] + prior)

    return single, one, after


def test_scores_follow_a_model_whose_probabilities_add_up(spark, scratch):
    pick = random.Random(3)
    texts = {i: " ".join(pick.choice("a b c d e f g h".split()) for _ in range(pick.randrange(6))) for i in range(100)}
    texts |= {200: None, 201: "", 202: "never seen A", 203: "a " + " a ".join(f"w{i}" for i in range(30))}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    single, one, after = plain_model([t for i, t in texts.items() if i not in held])
    for before in ("a", "\n", "never seen"):
        assert sum(after(before, w) for w in [*single, "another word"]) == pytest.approx(1)
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(scratch / "documents.parquet"))
    for row in run_language_model(spark, str(scratch)).collect():
        tokens = words_of(texts[row.doc_id])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id in held, len(tokens), sum(single.values()))
        assert row.n_known == sum(single[w] > 0 for w in tokens)
        assert row.base_score == pytest.approx(sum(math.log10(one(w)) for w in tokens))
        # Counts above 32 are rounded to about 2 percent.
        assert row.score == pytest.approx(sum(math.log10(after(b, w)) for b, w in zip(["\n", *tokens], tokens)), rel=0.01)


def test_many_blocks_give_the_scores_of_one(spark):
    from fitledger.llm.language_model import ModelRules

    texts = [(i, f"some words {i % 7} and {i % 13} more") for i in range(300)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in score_texts(rows, F.col("doc_id") % 3 > 0, rules).collect()} for rules in (ModelRules(), ModelRules(block_bytes=900, request_bytes=1)))
    assert one == pytest.approx(many)
