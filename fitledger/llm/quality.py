"""Text quality by compression: a text is like the kind of text whose dictionary shortens it more.

One zstandard dictionary is built from labelled good texts and one from bad ones.
A text's compressed sizes under both, relative to each other and to its length,
become a probability through a logistic curve fitted on further labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class QualityRules:
    """Bounds of the sample that a model is fitted on, and how texts are compressed.

    Of each kind of labelled text, ``texts_per_kind`` chosen by a hash of their id
    build the dictionary and as many others fit the curve; texts over
    ``longest_text`` characters are passed over in fitting, never in scoring."""

    texts_per_kind: int = 1500
    longest_text: int = 30_000
    dictionary_bytes: int = 112_640
    level: int = 3
    accepted: float = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve's weights; without weights every score is 0.5."""

    good: bytes = b""
    bad: bytes = b""
    weights: tuple[float, ...] = ()
    level: int = 3


def fit_quality(documents: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()) -> QualityModel:
    """Fit a model on ``documents`` (doc_id, text) whose id ``labels`` (doc_id, quality) marks as 1 or 0.

    Null texts, ids and labels are ignored.  Without labelled texts of both kinds
    there is nothing to learn and the model scores every text 0.5."""
    marked = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality")).cache()
    share = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    chosen = [
        marked.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * rules.texts_per_kind) for q in (0, 1)
    ]
    texts = documents.where(F.length("text") <= rules.longest_text).select("doc_id", "text")
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("quality", "text", F.xxhash64("doc_id").alias("at"))
    rows = sorted(sample.collect(), key=lambda r: (r["at"], r["text"]))
    marked.unpersist()
    kinds = {q: [r["text"].encode() for r in rows if r["quality"] == q] for q in (0, 1)}
    if min(map(len, kinds.values())) < 2:
        return QualityModel()
    bad, good = (_dictionary(kinds[q][::2], rules) for q in (0, 1))
    measures = _measures([*kinds[0][1::2], *kinds[1][1::2]], good, bad, rules.level)
    counts = [len(kinds[q][1::2]) for q in (0, 1)]
    target = np.repeat([0.0, 1.0], counts)
    weight = np.repeat([share[q] / counts[q] for q in (0, 1)], counts)
    return QualityModel(good, bad, _logistic_weights(measures, target, weight * len(target) / weight.sum()), rules.level)


def _dictionary(texts: list[bytes], rules: QualityRules) -> bytes:
    try:
        return zstandard.train_dictionary(rules.dictionary_bytes, texts, level=rules.level).as_bytes()
    except zstandard.ZstdError:  # too little text to select from: all of it serves
        return b"\n".join(texts)[-rules.dictionary_bytes :]


def _measures(texts: list[bytes], good: bytes, bad: bytes, level: int) -> np.ndarray:
    """For each text: a constant, the difference of its compressed sizes over their sum, how far it shrinks, its length."""
    sizes = np.zeros((len(texts), 2))
    for k, content in enumerate((good, bad)):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=level)
        compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary)
        sizes[:, k] = [len(compressor.compress(t)) for t in texts]
    length = np.array([len(t) + 1 for t in texts])
    total = sizes.sum(axis=1)
    difference, shrink = (sizes[:, 1] - sizes[:, 0]) / total, np.log(total / 2 / length)
    return np.stack([np.ones(len(texts)), 10 * difference, shrink, 10 * difference * shrink, shrink**2, 10 * difference**2, np.log(length) / 5], axis=1)


def _curve(measures: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(measures @ weights, -30, 30)))


def _logistic_weights(x: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float = 0.01) -> tuple[float, ...]:
    """Weighted logistic regression by Newton steps, halved while they don't improve the fit."""

    def loss(w: np.ndarray) -> float:
        p = np.clip(_curve(x, w), 1e-12, 1 - 1e-12)
        return float(ridge * w @ w / 2 - weight @ (target * np.log(p) + (1 - target) * np.log(1 - p)))

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = _curve(x, w)
        slope = x.T @ (weight * (p - target)) + ridge * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w - step
        if np.abs(step).max() < 1e-7:
            break
    return tuple(w.tolist())


def score_quality(documents: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``documents`` with a column ``score_col`` between 0 and 1, higher for texts like the good ones.

    Whole texts are compressed; a null text counts as empty.  A column that is
    already named ``score_col`` is replaced, and the text is the only input."""
    documents = documents.drop(score_col)
    place = documents.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            if model.weights and batch.num_rows:
                texts = [(t.as_py() or "").encode() for t in batch.column(place)]
                scores = _curve(_measures(texts, model.good, model.bad, model.level), np.array(model.weights))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, score_col])

    return documents.mapInArrow(score, T.StructType([*documents.schema.fields, T.StructField(score_col, T.DoubleType())]))


def held_out() -> Column:
    """Whether a document is kept out of fitting: a fifth of all, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_folder(spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()) -> QualityModel:
    """The model of a folder's labels, without those of held-out documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return fit_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), labels, rules)


def run_quality(spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()) -> DataFrame:
    """Quality score of every document, and whether it is accepted; held-out documents had no part in fitting."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(documents, fit_on_folder(spark, data_dir, rules))
    accepted = (F.col("quality_score") >= rules.accepted).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), accepted.alias("predicted"))
