"""Compact read-only storage of word pairs: an n-gram trie of Elias-Fano sequences in a memory-mapped file.

Words are hashes.  The first level holds the contexts; the second holds every
context's successors one after another, each as the context's rank followed by a
part of the successor's hash, which makes the whole level one growing sequence.  A
search for a successor is thus relative to its context.  A pair's count takes one
byte: small counts stand as they are, greater ones as logarithms, to about 2 percent.
The few that are too great for that stand exactly in a list of their own.
"""

from __future__ import annotations

import tempfile

import numpy as np

_SUCCESSOR_BITS = 40
_EXACT = 32  # counts up to this are their own value
_STEPS = 24  # values for each factor of e beyond
_FREQUENT = 255  # the value of pairs whose counts are listed


class EliasFano:
    """A growing sequence of 64-bit values in about ``2 + log2(range / length)`` bits each.

    The low bits stand in a packed array; the high parts are written in unary, a
    one for each value and a zero for each step.  ``store`` keeps the arrays."""

    def __init__(self, values: np.ndarray, store):
        top = int(values[-1]).bit_length() if len(values) else 1
        self.low_bits = min(56, max(1, top - max(1, len(values)).bit_length()))
        self.length = len(values)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        self.buckets = int(high[-1]) + 1 if len(values) else 0
        unary = np.zeros(-(-(len(values) + self.buckets + 1) // 64) * 64, dtype=np.uint8)
        unary[high + np.arange(len(values))] = 1
        zeros = 64 - unary.reshape(-1, 64).sum(axis=1, dtype=np.int64)
        self.zeros_before = store(np.concatenate([[0], np.cumsum(zeros)[:-1]]).astype(np.uint32))
        self.unary = store(np.packbits(unary).reshape(-1, 8))
        bits = np.zeros((len(values), self.low_bits), dtype=np.uint8)
        for k in range(self.low_bits):
            bits[:, k] = (values >> np.uint64(k)).astype(np.uint8) & 1
        self.low = store(np.concatenate([np.packbits(bits.ravel(), bitorder="little"), np.zeros(8, dtype=np.uint8)]))

    def _bucket_end(self, bucket: np.ndarray) -> np.ndarray:
        """How many values lie in ``bucket`` (from 0) and those before it; -1 stands for none."""
        word = np.searchsorted(self.zeros_before, bucket, "right") - 1
        word = np.maximum(word, 0)
        zeros = np.cumsum(1 - np.unpackbits(self.unary[word], axis=1), axis=1, dtype=np.uint8)
        place = (zeros <= (bucket - self.zeros_before[word])[:, None]).sum(axis=1)
        return np.where(bucket < 0, 0, word * 64 + place - bucket)

    def _low_part(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low_bits
        window = self.low[(bit >> 3)[:, None] + np.arange(8)].copy().view("<u8").ravel()
        return (window >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Places of ``values`` in the sequence; -1 for those it lacks."""
        found = np.full(len(values), -1)
        for start in range(0, len(values), 1 << 15):
            some = values[start : start + (1 << 15)]
            high = (some >> np.uint64(self.low_bits)).astype(np.int64)
            low = some & np.uint64((1 << self.low_bits) - 1)
            rows = np.flatnonzero(high < self.buckets)
            # The low parts grow within a bucket; a frequent context's buckets are long, so they are halved.
            at, last = self._bucket_end(high[rows] - 1), self._bucket_end(high[rows])
            end, low, searched = last.copy(), low[rows], np.arange(len(rows))
            while len(searched := searched[at[searched] < end[searched]]):
                middle = (at[searched] + end[searched]) // 2
                before = self._low_part(middle) < low[searched]
                at[searched[before]] = middle[before] + 1
                end[searched[~before]] = middle[~before]
            inside = np.flatnonzero(at < last)
            same = inside[self._low_part(at[inside]) == low[inside]]
            found[start + rows[same]] = at[same]
        return found


class NgramTrie:
    """Contexts, their successors and a value for each pair, from pairs sorted by context and successor."""

    def __init__(self, context: np.ndarray, successor: np.ndarray, counts: np.ndarray):
        self._file = tempfile.TemporaryFile()
        contexts, rank = np.unique(context, return_inverse=True)
        self.contexts = EliasFano(contexts, self._store)
        keys = self._keys(rank, successor)
        self.successors = EliasFano(keys, self._store)
        steps = _EXACT + np.rint(_STEPS * np.log(np.maximum(counts, _EXACT) / _EXACT))
        values = np.where(counts <= _EXACT, counts, np.minimum(steps, _FREQUENT)).astype(np.uint8)
        self.values = self._store(values)
        self.frequent = np.flatnonzero(values == _FREQUENT)
        self.frequent_counts = counts[self.frequent].astype(np.float64)

    def _store(self, array: np.ndarray) -> np.ndarray:
        if not array.size:
            return array
        at = self._file.seek(0, 2)
        at += -at % 64
        self._file.seek(at)
        self._file.write(array.tobytes())
        self._file.flush()
        return np.memmap(self._file, dtype=array.dtype, mode="r", offset=at, shape=array.shape)

    @staticmethod
    def _keys(rank: np.ndarray, successor: np.ndarray) -> np.ndarray:
        return (rank.astype(np.uint64) << np.uint64(_SUCCESSOR_BITS)) | (successor >> np.uint64(64 - _SUCCESSOR_BITS))

    def lookup(self, context: np.ndarray, successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of pairs, 0 for those that are not in the trie, and the listed counts of the frequent ones among them."""
        rank = self.contexts.find(context)
        known = np.flatnonzero(rank >= 0)
        place = self.successors.find(self._keys(rank[known], successor[known]))
        values = np.zeros(len(context), dtype=np.uint8)
        place, known = place[place >= 0], known[place >= 0]
        values[known] = self.values[place]
        return values, self.frequent_counts[np.searchsorted(self.frequent, place[values[known] == _FREQUENT])]


def pair_count(values: np.ndarray, frequent_counts: np.ndarray) -> np.ndarray:
    """The counts that a lookup's answer stands for."""
    counts = values.astype(np.float64)
    great = values > _EXACT
    counts[great] = _EXACT * np.exp((counts[great] - _EXACT) / _STEPS)
    counts[values == _FREQUENT] = frequent_counts
    return counts
