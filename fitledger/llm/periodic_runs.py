"""Find and collapse stretches of a text that repeat a phrase over and over.

A run is a stretch of words that repeats with a period and can't be extended either
way.  Every run has a root: a phrase of that length which is the longest Lyndon word
(least among its rotations) where it starts, in one of the two orders of words.  So
the longest Lyndon word at each position is a candidate, and the words that it has
in common with those one period on, forwards and backwards, tell how far its run
reaches.  How far two positions agree is the depth of the lowest common ancestor of
their leaves in a suffix tree, built in one pass over the words and over their
reversal, and looked up in constant time on the tree's Euler tour.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import odd_constants, text_slices


@dataclass(frozen=True)
class RunRules:
    """The fewest words of a run and the fewest repetitions of its period (at least 2)."""

    words: int = 6
    repetitions: int = 4


class SuffixTree:
    """The suffix tree of a sequence of symbols >= 0, read from left to right, with its leaves in order.

    ``order`` lists the suffixes in ascending order, a suffix before those that it
    begins, and ``shared`` how many symbols each has in common with the next one: the
    depth of the node that the tour passes between the two leaves."""

    def __init__(self, symbols: list[int]):
        self.size = len(symbols)
        self._grow([*symbols, -1])
        self._walk()
        self.rank = np.empty(self.size, dtype=np.int64)
        self.rank[self.order] = np.arange(self.size)
        # Row k holds the least depth between leaf i and leaf i + 2**k.
        self.least = [self.shared]
        while 2 << len(self.least) - 1 <= len(self.shared):
            row, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(row[:-half], row[half:]))

    def _grow(self, text: list[int]) -> None:
        """Ukkonen's construction: add one symbol at a time, splitting edges where the next symbol differs."""
        begin, end, link = [0], [0], [0]
        children: list[dict[int, int] | None] = [{}]
        last = len(text)
        node, edge, length, waiting = 0, 0, 0, 0
        for at, symbol in enumerate(text):
            waiting += 1
            fresh = -1
            while waiting:
                if not length:
                    edge = at
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = len(begin)
                    begin.append(at)
                    end.append(last)
                    link.append(0)
                    children.append(None)
                    if fresh >= 0:
                        link[fresh] = node
                        fresh = -1
                else:
                    start = begin[child]
                    reach = end[child] - start
                    if length >= reach:
                        edge, length, node = edge + reach, length - reach, child
                        continue
                    if text[start + length] == symbol:
                        length += 1
                        if fresh >= 0:
                            link[fresh] = node
                        break
                    split = len(begin)
                    begin += [start, at]
                    end += [start + length, last]
                    link += [0, 0]
                    children += [{text[start + length]: child, symbol: split + 1}, None]
                    begin[child] = start + length
                    children[node][text[edge]] = split
                    if fresh >= 0:
                        link[fresh] = split
                    fresh = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self.begin, self.end, self.children, self.last = begin, end, children, last

    def _walk(self) -> None:
        """The Euler tour, children in the order of their symbols, kept as the leaves and the depths between them."""
        begin, end, children, last = self.begin, self.end, self.children, self.last
        order, shared = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, above = stack.pop()
            below = children[node]
            if below is None:
                order.append(last - depth)
                shared.append(above)
                continue
            for symbol in sorted(below, reverse=True):
                child = below[symbol]
                stack.append((child, depth + end[child] - begin[child], depth))
            # The first leaf below is reached from outside this node.
            stack[-1] = (*stack[-1][:2], above)
        # The leaf of the closing mark comes first.
        self.order, self.shared = np.array(order[1:], dtype=np.int64), np.array(shared[2:], dtype=np.int64)
        del self.begin, self.end, self.children

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and at ``b`` have in common; the two differ."""
        x, y = self.rank[a], self.rank[b]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level).tolist():
            some = level == k
            row = self.least[k]
            out[some] = np.minimum(row[low[some]], row[high[some] - (1 << k)])
        return out


def next_beyond(rank: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix the next one on its right that is less, and the next that is greater; the length where none is."""
    size = len(rank)
    less, greater = [size] * size, [size] * size
    falling, rising = [], []
    for at, own in enumerate(rank):
        while rising and rank[rising[-1]] > own:
            less[rising.pop()] = at
        while falling and rank[falling[-1]] < own:
            greater[falling.pop()] = at
        rising.append(at)
        falling.append(at)
    return np.array(less), np.array(greater)


def runs_between(symbols: list[int], rules: RunRules) -> np.ndarray:
    """All runs of a sequence of symbols as rows of (start, length, period)."""
    size = len(symbols)
    ahead, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    # A suffix's longest Lyndon word ends before the next lesser suffix (in the reverse order: the next greater one).
    for beyond in next_beyond(ahead.rank.tolist()):
        at = np.arange(size)
        period = beyond - at
        likely = (beyond < size) & (rules.repetitions * period <= size)
        at, period = at[likely], period[likely]
        right = ahead.common(at, at + period)
        left = np.zeros(len(at), dtype=np.int64)
        inside = at > 0
        left[inside] = back.common(size - at[inside], size - at[inside] - period[inside])
        runs = np.stack([at - left, left + period + right, period], axis=1)
        found.append(runs[runs[:, 1] >= np.maximum(rules.words, rules.repetitions * period)])
    return np.unique(np.concatenate(found), axis=0)


def repetitive_stretches(symbols: np.ndarray, rules: RunRules) -> list[tuple[int, int]]:
    """Ends of the stretches that can hold a run.

    Let a run have ``n`` words and the period ``p``.  Of ``k`` successive words in it,
    the same stand ``p`` words earlier or later in it too if ``n >= 2 * p + k - 1``.
    With the ``k`` that fits all permitted runs, a run thus lies within a stretch in
    which each ``k`` successive words occur again in the text.  They are compared by
    a sum, and equal sums of different words only make stretches longer."""
    width = max(1, min(max(rules.words, rules.repetitions * p) - 2 * p + 1 for p in range(1, rules.words + 1)))
    grams = len(symbols) - width + 1
    if len(symbols) < rules.words or grams < 1:
        return []
    sums = np.zeros(grams, dtype=np.uint64)
    for j, factor in enumerate(odd_constants(width, seed=5)):
        sums += symbols[j : j + grams] * factor
    order = np.argsort(sums)
    same = np.concatenate([[False], sums[order[1:]] == sums[order[:-1]], [False]])
    again = np.zeros(grams + 2, dtype=np.int8)
    again[order + 1] = same[:-1] | same[1:]
    turns = np.flatnonzero(np.diff(again)).reshape(-1, 2) + [0, width - 1]
    return [(a, b) for a, b in turns.tolist() if b - a >= rules.words]


def runs_of_words(words: list[bytes], rules: RunRules) -> np.ndarray:
    """All runs of a text's words as rows of (start, length, period), in this order."""
    number: dict[bytes, int] = {}
    symbols = [number.setdefault(w, len(number)) for w in words]
    found = [np.zeros((0, 3), dtype=np.int64)]
    for start, end in repetitive_stretches(np.array(symbols, dtype=np.uint64), rules):
        found.append(runs_between(symbols[start:end], rules) + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without the repetitions: of each run the first period stays, unless another run repeats it."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return b" ".join([words[i] for i in kept.tolist()])


RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def find_periodic_runs(
    documents: DataFrame, rules: RunRules = RunRules(), text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed"
) -> DataFrame:
    """``documents`` with the runs of whole texts and the texts without their repetitions.

    Words are separated by ASCII white space and compared exactly.  ``runs_col`` lists
    (start, length, period) in words by start, then period; ``collapsed_col`` joins
    the words that stay by single spaces.  A null or empty text has no runs and
    collapses to an empty text.  Columns already named so are replaced."""
    documents = documents.drop(runs_col, collapsed_col)
    place = documents.columns.index(text_col)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(place)):
                runs, rest = [], []
                for text in texts.to_pylist():
                    words = (text or "").encode().split()
                    runs.append(runs_of_words(words, rules))
                    rest.append(collapsed(words, runs[-1]))
                every = np.concatenate(runs)
                ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
                fields = pa.StructArray.from_arrays([pa.array(every[:, i]) for i in range(3)], names=["start", "length", "period"])
                rows = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(ends), fields), pa.array(rest, pa.binary()).cast(pa.string())],
                    names=[*batch.schema.names, runs_col, collapsed_col],
                )

    added = [T.StructField(runs_col, RUNS), T.StructField(collapsed_col, T.StringType())]
    return documents.mapInArrow(find, T.StructType([*documents.schema.fields, *added]))


def longest_runs(documents: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Per document of (doc_id, text) the number of runs, its longest run and digests of all runs and of the collapsed text.

    Among runs of equal length the first counts, then the one with the least period."""
    found = find_periodic_runs(documents.select("doc_id", "text"), rules)
    best = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed")
    return found.select(
        "doc_id",
        "n_runs",
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
