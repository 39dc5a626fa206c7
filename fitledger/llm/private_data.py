"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns find well-formed values.  A skip-chain conditional random field
then labels the other tokens that hold a digit or an at sign: neighbouring tokens
share potentials, and so do distant ones that are equal or end in the same seven
digits, so that a value written once in full is also found where it is repeated
in another form.  Loopy message passing over each whole document makes the
labels agree.  Ordinary words can't carry a label and thus pass no messages, so
they are left out of the graph.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, exact: boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Values start where digits start, so a look-behind spares repeated attempts within a long number.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")

Span = tuple[str, int, int]


def exact_spans(text: str) -> list[Span]:
    """Well-formed values, kind by kind from left to right, in code points with an exclusive end."""
    spans: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            spans.append(("email", start, free := domain.end()))
        at = text.find("@", max(at + 1, free))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str) -> bool:
    digits = [int(d) for d in _digits(text)]
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


@dataclass(frozen=True)
class PrivateDataModel:
    """Weights of the random field: a label's score by token features, by the label before, and by that of a similar token."""

    shape: tuple[tuple[float, ...], ...]
    neighbour: float
    similar: float
    certain: float = 0.9


_SHAPES = 12


def _shape(token: str) -> int:
    """A coarse class of tokens: an at sign, or the number of digits and whether letters stand between them."""
    if "@" in token:
        return 0
    digits = len(_digits(token))
    size = next(i for i, most in enumerate((3, 6, 10, 15, 10**9)) if digits <= most)
    return 1 + 2 * size + any(c.isalpha() for c in token)


@dataclass
class _Graph:
    """Tokens of one or more documents as nodes; ``known`` is a label from an exact span or -1."""

    spans: list[tuple[int, int, int]]
    shapes: np.ndarray
    known: np.ndarray
    near: np.ndarray
    far: np.ndarray


def _graph(texts: list[str], found: list[list[Span]]) -> _Graph:
    spans, shapes, known, near, far = [], [], [], [], []
    for doc, (text, exact) in enumerate(zip(texts, found, strict=True)):
        ordered, at = sorted((a, b, KINDS.index(k) + 1) for k, a, b in exact), 0
        seen: dict[str, int] = {}
        before = None
        for place, m in enumerate(_TOKEN.finditer(text)):
            token = m[0]
            if not ("@" in token or any(c in "0123456789" for c in token)):
                continue
            while at < len(ordered) and ordered[at][1] <= m.start():
                at += 1
            node = len(spans)
            spans.append((doc, *m.span()))
            shapes.append(_shape(token))
            known.append(ordered[at][2] if at < len(ordered) and ordered[at][0] < m.end() else -1)
            if before == place - 1 and node:
                near.append((node - 1, node))
            before = place
            digits = _digits(token)
            key = digits[-7:] if len(digits) >= 7 and "@" not in token else token.strip(".,;:!?()\"'").lower()
            if key in seen and len(key) >= 7:
                far.append((seen[key], node))
            seen[key] = node
    edges = [np.array(e, dtype=np.int64).reshape(-1, 2) for e in (near, far)]
    return _Graph(spans, np.array(shapes, dtype=np.int64), np.array(known, dtype=np.int64), *edges)


def _beliefs(graph: _Graph, model: PrivateDataModel, rounds: int = 12) -> np.ndarray:
    """Each node's label probabilities after loopy message passing (label 0: not personal)."""
    labels = len(KINDS) + 1
    own = np.array(model.shape)[graph.shapes]
    fixed = graph.known >= 0
    own[fixed] = -20.0
    own[fixed, graph.known[fixed]] = 0.0
    edges = np.concatenate([graph.near, graph.far])
    source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
    back = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
    bonus = np.tile(np.repeat([model.neighbour, model.similar], [len(graph.near), len(graph.far)]), 2)
    agree = np.eye(labels)[None] * bonus[:, None, None]
    messages = np.zeros((len(source), labels))
    for _ in range(rounds if len(source) else 0):
        total = own.copy()
        np.add.at(total, target, messages)
        sent = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + agree, axis=1)
        messages = (messages + sent - sent.max(axis=1, keepdims=True)) / 2
    total = own.copy()
    np.add.at(total, target, messages)
    likely = np.exp(total - total.max(axis=1, keepdims=True))
    return likely / likely.sum(axis=1, keepdims=True)


def added_spans(texts: list[str], found: list[list[Span]], model: PrivateDataModel) -> list[list[Span]]:
    """Values that the random field adds to the exact ones, by text."""
    graph = _graph(texts, found)
    added: list[list[Span]] = [[] for _ in texts]
    if graph.spans:
        beliefs = _beliefs(graph, model)
        for node in np.flatnonzero((graph.known < 0) & (beliefs[:, 1:].max(axis=1) >= model.certain)):
            doc, start, end = graph.spans[node]
            token = texts[doc][start:end]
            start += len(token) - len(token.lstrip(".,;:!?()\"'"))
            end -= len(token) - len(token.rstrip(".,;:!?()\"'"))
            added[doc].append((KINDS[int(beliefs[node, 1:].argmax())], start, end))
    return added


def fit_private_data(documents: DataFrame, text_col: str = "text", sample: int = 2000) -> PrivateDataModel:
    """Fit the random field on at most ``sample`` texts with digits or at signs, labelled by the exact patterns.

    The texts are those with the least hashes.  A label's score for a shape is its
    smoothed log frequency there; the neighbour weight is the log odds that
    adjacent tokens agree beyond chance, by pseudo-likelihood.  Similar tokens are
    taken to agree as strongly as equal tokens do in the sample, with one
    disagreement added."""
    rows = documents.where(F.col(text_col).rlike("[0-9@]") & (F.length(text_col) <= 30_000))
    rows = rows.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("at"))
    last = rows.select("at").distinct().orderBy("at").limit(sample).agg(F.max("at")).first()[0]
    texts = sorted(r["text"] for r in rows.where(F.col("at") <= last).groupBy("at").agg(F.first("text").alias("text")).collect())
    graph = _graph(texts, [exact_spans(t) for t in texts])
    truth = np.maximum(graph.known, 0)
    counts = np.full((_SHAPES, len(KINDS) + 1), 0.05)
    counts[:, 0] = 1.0
    np.add.at(counts, (graph.shapes, truth), 1)
    shape = np.log(counts / counts.sum(axis=1, keepdims=True))
    share = np.bincount(truth, minlength=len(KINDS) + 1) / max(1, len(truth))

    def agreement(edges: np.ndarray) -> float:
        personal = edges[(truth[edges] > 0).any(axis=1)] if len(edges) else edges
        same = float((truth[personal[:, 0]] == truth[personal[:, 1]]).sum()) if len(personal) else 0.0
        chance = float((share[1:] ** 2).sum() + 0.01)
        return float(np.log((same + 1) / (len(personal) - same + 1)) - np.log(chance))

    return PrivateDataModel(tuple(map(tuple, shape.tolist())), max(0.0, agreement(graph.near) / 4), max(8.0, agreement(graph.far)))


def find_private_data(
    documents: DataFrame, model: PrivateDataModel, text_col: str = "text", spans_col: str = "private_data", redact: bool = False
) -> DataFrame:
    """``documents`` with a column ``spans_col``: (kind, start, end, exact) of all values found.

    ``exact`` tells well-formed values from those that the random field adds.
    Positions are code points, ends exclusive.  With ``redact`` each value in
    ``text_col`` is replaced by its kind in square brackets, the positions being
    those in the original.  Null and empty texts hold nothing and stay.  A column
    already named ``spans_col`` is replaced."""
    documents = documents.drop(spans_col)
    place = documents.columns.index(text_col)
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]
    span_type = pa.list_(pa.struct(fields))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False).to_numpy(zero_copy_only=False))
            texts = column.take(pa.array(rows)).to_pylist()
            exact = [exact_spans(t) for t in texts]
            spans: list[list[Span]] = [[] for _ in range(batch.num_rows)]
            for row, base, more in zip(rows, exact, added_spans(texts, exact, model), strict=True):
                spans[row] = base + more
            columns = list(batch.columns)
            if redact and any(spans):
                hidden = {row: redacted(text, spans[row]) for row, text in zip(rows.tolist(), texts, strict=True) if spans[row]}
                mask = np.zeros(batch.num_rows, dtype=bool)
                mask[list(hidden)] = True
                columns[place] = pc.replace_with_mask(column, pa.array(mask), pa.array([hidden[r] for r in sorted(hidden)], column.type))
            counts = dict(zip(rows.tolist(), map(len, exact), strict=True))
            found = pa.array(
                [[{"kind": k, "start": a, "end": b, "exact": i < counts[row]} for i, (k, a, b) in enumerate(s)] for row, s in enumerate(spans)],
                span_type,
            )
            yield pa.RecordBatch.from_arrays([*columns, found], names=[*batch.schema.names, spans_col])

    return documents.mapInArrow(find, T.StructType([*documents.schema.fields, T.StructField(spans_col, T._parse_datatype_string(SPANS))]))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans count as one."""
    out, at = [], 0
    for kind, start, end in sorted(((k, a, b) for k, a, b in spans), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def run_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the list of personal data in every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_private_data(documents, fit_private_data(documents))
    exact = F.filter("private_data", lambda s: s["exact"])
    kinds = F.transform(exact, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(exact), 256).alias("base_sha256"), written(F.col("private_data")).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind in the order of ``KINDS`` and then by start, joined by commas."""
    rank = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(rank, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
    texts = F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(texts, ",")
