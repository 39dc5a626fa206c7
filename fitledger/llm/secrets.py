"""Secrets in texts: credentials by pattern, and random strings by character Markov models.

Two first-order models over characters, one of random strings and one of ordinary
words and identifiers, are trained from labelled samples: fixed ones, and those that
some of the texts hold.  A long run of key-like
characters counts as a secret if the random model explains it better: the mean
log-likelihood ratio of its character pairs is above a threshold.  Everything runs
as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LONG_RUN = r"[A-Za-z0-9+/_=-]{20,}"
# A text that holds an assigned secret has one of these in lower case.  Those of other kinds are long runs.
_KEYWORDS = ("passw", "secret", "token", "api_key", "apikey")

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
_SIZE = len(_ALPHABET) + 1
_MARK, _OTHER, _COVER = "\x01", "\x02", "\x03"
# A long run that touches no covered span.  Runs are as long as they can be, so one that overlaps a span touches it too.
_FREE_RUN = rf"(?<![A-Za-z0-9+/_=\-{_COVER}])[A-Za-z0-9+/_=-]{{20,}}+(?!{_COVER})"


@dataclass(frozen=True)
class SecretModel:
    """The log-likelihood ratio of each character pair, row by row, and the least mean ratio of a secret."""

    ratios: tuple[float, ...]
    threshold: float = 0.5


def _codes(text: Column) -> Column:
    """The characters' places in the alphabet; 0 for any other."""
    return F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.instr(F.lit(_ALPHABET), c))


def fit_secrets(samples: DataFrame) -> SecretModel:
    """Train both models on ``samples`` (text, secret): true for random strings, false for ordinary ones.

    Pairs are counted with one added to each; null texts and labels are ignored."""
    codes = samples.where("text IS NOT NULL AND secret IS NOT NULL").select("secret", _codes(F.col("text")).alias("c"))
    pairs = codes.select("secret", F.explode(F.arrays_zip(F.expr("slice(c, 1, greatest(size(c) - 1, 0))").alias("a"), F.expr("slice(c, 2, size(c))").alias("b"))).alias("p"))
    counts = pairs.groupBy("secret", (F.col("p.a") * _SIZE + F.col("p.b")).alias("pair")).count()
    seen = {(r["secret"], r["pair"]): r["count"] for r in counts.collect()}  # at most twice the alphabet squared

    def likelihoods(secret: bool) -> list[float]:
        rows = [[seen.get((secret, a * _SIZE + b), 0) + 1 for b in range(_SIZE)] for a in range(_SIZE)]
        return [n / sum(row) for row in rows for n in row]

    from math import log

    return SecretModel(tuple(round(log(a / b), 4) for a, b in zip(likelihoods(True), likelihoods(False), strict=True)))


# Common parts of identifiers, joined in pairs for the fixed samples.
_NAME_PARTS = (
    "account address array batch buffer cache check client column config count data default device document error event "
    "field file filter format handler header index input item key label length level list load local manager message "
    "method model name node number object option output page parameter path process product query record request result "
    "row server service session size source start state status string system table target text time type update user value version"
).split()


def fixed_samples(spark: SparkSession) -> DataFrame:
    """Labelled samples that need no corpus: digests in several alphabets, and identifiers in several styles."""
    digests = spark.range(600).select(F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("h"))
    written = F.array(F.base64(F.unhex("h")), F.translate(F.base64(F.unhex(F.reverse("h"))), "+/=", ""), F.substring("h", 1, 16))
    random = digests.select(F.explode(written).alias("text"), F.lit(True).alias("secret"))
    parts = F.array(*[F.lit(p) for p in _NAME_PARTS])
    pair = [F.get(parts, (F.col("id") % len(_NAME_PARTS)).cast("int")), F.get(parts, (F.col("id") * 7 % len(_NAME_PARTS)).cast("int"))]
    names = F.array(F.concat_ws("_", *pair), F.concat_ws("-", *pair), F.concat(pair[0], F.initcap(pair[1])), F.upper(F.concat_ws("_", *pair)))
    return random.union(spark.range(600).select(F.explode(names), F.lit(False)))


def labelled_samples(documents: DataFrame, text_col: str = "text", texts: int = 1000, most_characters: int = 30_000) -> DataFrame:
    """The fixed samples, and the credentials and ordinary words of at most ``texts`` different texts.

    The texts are those with the least hashes among texts of at most
    ``most_characters``; exact patterns tell the labels."""
    rows = documents.where(F.length(text_col) <= most_characters).select(F.col(text_col).alias("t"), F.xxhash64(text_col).alias("at"))
    last = rows.select("at").distinct().orderBy("at").limit(texts).agg(F.max("at")).first()[0]
    rows = rows.where(F.col("at") <= last).groupBy("at").agg(F.first("t").alias("t"))
    secret = F.regexp_extract_all("t", F.lit(f"{ACCESS}|{HEX}"), F.lit(0))
    ordinary = F.regexp_extract_all("t", F.lit(r"\b[A-Za-z]+(?:[_-][A-Za-z]+)*\b"), F.lit(0))
    found = rows.select(F.explode(secret), F.lit(True)).union(rows.select(F.explode(ordinary), F.lit(False)))
    return fixed_samples(documents.sparkSession).union(found)


def _marked(text: Column, pattern: str) -> Column:
    """The text with a mark before and after each of the leftmost non-overlapping matches."""
    return F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}")


def _matches(marked: Column) -> Column:
    """(start, end, value) of the matches that are set off by marks, in code points.

    The text is cut at the marks, so every second part is a match; every second
    mark stands at a start, moved on by the marks before it.
    Nothing is built up match by match, so long lists take time in proportion."""
    parts = F.split(marked, _MARK)
    marks = F.array_compact(F.transform(F.split(marked, ""), lambda c, i: F.when(c == _MARK, i)))
    starts = F.transform(F.filter(marks, lambda _, i: i % 2 == 0), lambda at, i: at - 2 * i)
    pairs = F.arrays_zip(starts.alias("start"), F.filter(parts, lambda _, i: i % 2 == 1).alias("value"))
    found = F.transform(pairs, lambda m: F.struct(m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("end"), m["value"].alias("value")))
    return F.when(F.contains(marked, F.lit(_MARK)), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _covered(text: Column, pattern: str, counts: Callable[[Column], Column] = lambda _: F.lit(True)) -> Column:
    """The text with each match that counts covered, character by character."""
    parts = F.split(_marked(text, pattern), _MARK)
    return F.array_join(F.transform(parts, lambda p, i: F.when((i % 2 == 1) & counts(p), F.repeat(F.lit(_COVER), F.length(p))).otherwise(p)), "")


def _assigned(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 2)) >= 6


def _randomness(value: Column, model: SecretModel) -> Column:
    """Mean log-likelihood ratio of a string's character pairs."""
    ratios = F.split(F.lit(",".join(map(str, model.ratios))), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(s: Column, code: Column) -> Column:
        ratio = F.when(s["last"] < 0, F.lit(0.0)).otherwise(F.get(ratios, s["last"] * _SIZE + code))
        return F.struct(code.alias("last"), (s["sum"] + ratio).alias("sum"))

    return F.aggregate(_codes(value), start, step, lambda s: s["sum"]) / F.greatest(F.length(value) - 1, F.lit(1))


def find_secrets(documents: DataFrame, model: SecretModel, text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """``documents`` with a column ``spans_col``: (start, rank, end, kind) of all secrets by start, then kind.

    Positions are code points, ends exclusive; ``rank`` is the kind's place in
    ``KINDS``.  A ``random`` span overlaps no other.  Null and empty texts hold
    none.  A column already named ``spans_col`` is replaced."""
    # The caller's columns travel in one struct, where their names can't clash with those used here.
    rows = documents.drop(spans_col).select(F.struct("*").alias("row"))
    raw = F.col("row")[text_col]
    long = raw.rlike(LONG_RUN)
    some = long | reduce(or_, [F.contains(F.lower(raw), F.lit(k)) for k in _KEYWORDS])
    # Steps use the columns of the step before several times, so each has its own select, which computes them once.
    texts = rows.select("row", F.when(some, F.translate(raw, _MARK + _COVER, _OTHER * 2)).alias("text"), long.alias("long"))
    text = F.col("text")
    free = _marked(_covered(_covered(_covered(text, ASSIGN, _assigned), ACCESS), HEX), _FREE_RUN)
    kinds = [_marked(text, p).alias(k) for k, p in zip(KINDS, (ASSIGN, ACCESS, HEX))]
    marked = texts.select("row", *kinds, F.when(F.col("long"), free).alias("free"))

    def spans(matches: Column, kind: str) -> Column:
        return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    assigned = F.filter(_matches(F.col("assign")), lambda m: _assigned(m["value"]))
    base = F.concat(spans(assigned, "assign"), *[spans(_matches(F.col(k)), k) for k in ("access", "hex")])
    found = marked.select("row", base.cast("array<struct<start:int,rank:int,end:int,kind:string>>").alias("base"), _matches(F.col("free")).alias("free"))
    random = spans(F.filter("free", lambda r: _randomness(r["value"], model) >= model.threshold), "random")
    every = F.when(F.size("free") > 0, F.concat("base", random)).otherwise(F.col("base"))
    return found.select("row.*", F.array_sort(every).alias(spans_col))


def run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the list of secrets in every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents, fit_secrets(labelled_samples(documents)))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    ranks = F.transform("secrets", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:3])]
    base = F.filter("secrets", lambda s: s["rank"] < 3)
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
