"""Encode and decode text with a byte-pair vocabulary that marks word ends.

A word starts as one part for each byte.  Its parts and the merge rank of every two
adjacent parts lie in contiguous arrays, which are scanned for the least rank; the
boundary there is deleted and the ranks beside it are looked up anew, until no two
adjacent parts merge.  Short words of a similar length are scanned together, as the
rows of one matrix.  Long ones keep their boundaries in a heap instead, as scanning
them again and again would take time that grows with the square of their length.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .word_codes import BYTE_NAMES, PLAIN, WordCodes, id_lists, special_tokens
from .words import text_slices

NEVER = np.iinfo(np.int64).max
SHORT = 48


class MergeTable:
    """The merges of a vocabulary, applied to runs of bytes that end a word."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as source:
            described = json.load(source)
        model = described["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or described["decoder"]:
            raise ValueError(f"{tokenizer_file}: not a byte-pair vocabulary with marked word ends")
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        rules = Tokenizer.from_file(tokenizer_file)
        self.normalizer, self.splitter = rules.normalizer, rules.pre_tokenizer
        self.none = max(vocabulary.values()) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] * (self.none + 1) + vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        names = [chr(BYTE_NAMES.get(b, b)) for b in range(256)]
        self.inner = np.array([vocabulary[n] for n in names])
        self.final = np.array([vocabulary[n + end] for n in names])
        self.byte_of = {n: b for b, n in enumerate(names)}
        tokens = vocabulary | special_tokens(tokenizer_file)
        by_id: list[str | None] = [None] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            by_id[i] = token
        self.tokens = pa.array(by_id, pa.string())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of adjacent parts; ``NEVER`` if they don't merge."""
        key = left * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def runs(self, word: str) -> list[bytes]:
        """The runs of bytes that a word is split into."""
        plain = PLAIN.fullmatch(word)
        if plain:
            return [run.encode() for run in (plain[1].lower(), plain[2]) if run]
        split = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))
        return [bytes([self.byte_of[c] for c in run]) for run, _ in split]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids joined."""
        number: dict[bytes, int] = {}
        of_word = [[number.setdefault(run, len(number)) for run in self.runs(w)] for w in words]
        sizes, pool = self.merge_runs(list(number))
        starts = np.cumsum(sizes) - sizes
        counts = np.array([len(r) for r in of_word], dtype=np.int64)
        used = np.array([i for r in of_word for i in r], dtype=np.int64)
        own = sizes[used]
        ids = pool[np.arange(own.sum()) + np.repeat(starts[used] - np.cumsum(own) + own, own)]
        total = np.concatenate([[0], np.cumsum(own)])
        ends = np.cumsum(counts)
        return total[ends] - total[ends - counts], ids

    def merge_runs(self, runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each run, and all ids joined in the order of the runs."""
        lengths = np.array([len(r) for r in runs], dtype=np.int64)
        rows, sizes, parts = [], [], []
        for low, high in ((0, 6), (6, 10), (10, 16), (16, SHORT)):
            some = np.flatnonzero((lengths > low) & (lengths <= high))
            for at in range(0, len(some), 1 << 14):
                for r, ids in self._scan(some[at : at + (1 << 14)], runs, high):
                    rows.append(r)
                    sizes.append(np.full(len(r), ids.shape[1]))
                    parts.append(ids.ravel())
        for i in np.flatnonzero(lengths > SHORT).tolist():
            ids = self._merge_long(runs[i])
            rows.append(np.array([i]))
            sizes.append(np.array([len(ids)]))
            parts.append(ids)
        if not rows:
            return np.zeros(len(runs), dtype=np.int64), np.zeros(0, dtype=np.int64)
        row, size, pool = np.concatenate(rows), np.concatenate(sizes), np.concatenate(parts)
        order = np.argsort(row)
        starts, size = (np.cumsum(size) - size)[order], size[order]
        counts = np.zeros(len(runs), dtype=np.int64)
        counts[row[order]] = size
        return counts, pool[np.arange(len(pool)) + np.repeat(starts - np.cumsum(size) + size, size)]

    def _scan(self, chosen: np.ndarray, runs: list[bytes], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge runs of at most ``width`` bytes; gives groups of runs with equally many ids, and these."""
        padded = np.frombuffer(b"".join([runs[i].ljust(width, b"\0") for i in chosen.tolist()]), dtype=np.uint8)
        left = np.array([len(runs[i]) for i in chosen.tolist()])
        column = np.arange(width)
        data = padded.reshape(-1, width)
        parts = np.where(column < left[:, None], self.inner[data], self.none)
        last = np.arange(len(chosen)), left - 1
        parts[last] = self.final[data[last]]
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while len(chosen):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(chosen), dtype=np.int64)
            rank = ranks[np.arange(len(chosen)), best] if ranks.shape[1] else np.full(len(chosen), NEVER)
            done = rank == NEVER
            for size in np.unique(left[done]).tolist():
                ready = done & (left == size)
                yield chosen[ready], parts[ready, :size]
            going = ~done
            chosen, left, best, rank = chosen[going], left[going] - 1, best[going], rank[going]
            if not len(chosen):
                break
            parts, ranks, every = parts[going], ranks[going], np.arange(len(chosen))
            parts[every, best] = self.merged[rank]
            keep = np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts, keep + (keep > best[:, None]), axis=1)
            keep = keep[:-1]
            ranks = np.take_along_axis(ranks, keep + (keep >= best[:, None]), axis=1)
            for beside in (best - 1, best):
                near = (beside >= 0) & (beside < ranks.shape[1])
                row, at = every[near], beside[near]
                ranks[row, at] = self.rank(parts[row, at], parts[row, at + 1])

    def _merge_long(self, run: bytes) -> np.ndarray:
        """Merge one long run, least rank first and leftmost among equals."""
        data = np.frombuffer(run, dtype=np.uint8)
        first = self.inner[data]
        first[-1] = self.final[data[-1]]
        ranks = self.rank(first[:-1], first[1:])
        parts, end = first.tolist(), len(first)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(int(ranks[i]), i, parts[i], parts[i + 1]) for i in np.flatnonzero(ranks != NEVER).tolist()]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}
        while heap:
            rank, at, a, b = heapq.heappop(heap)
            right = after[at]
            if parts[at] != a or right == end or parts[right] != b:
                continue  # one of the two has merged otherwise
            parts[at], parts[right] = int(self.merged[rank]), -1
            after[at] = after[right]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end:
                    pair = parts[left], parts[after[left]]
                    if pair not in known:
                        known[pair] = int(self.rank(np.array(pair[0]), np.array(pair[1])))
                    if known[pair] != NEVER:
                        heapq.heappush(heap, (known[pair], left, *pair))
        return np.array([p for p in parts if p >= 0])

    def decode(self, lists: pa.Array) -> pa.Array:
        """The texts of id lists (as ``id_lists`` gives them); ids outside the vocabulary are passed over."""
        lists = pc.fill_null(lists.cast(pa.large_binary()), b"")
        ids = np.frombuffer(b"".join(lists.to_pylist()), dtype="<u4")
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(lists).to_numpy(zero_copy_only=False)) // 4])
        tokens = self.tokens.take(pa.array(ids, mask=ids >= len(self.tokens)))
        if tokens.null_count:
            valid = tokens.is_valid().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(valid)])[ends]
            tokens = tokens.drop_null()
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), tokens), " ")


@lru_cache(maxsize=1)
def _coder(tokenizer_file: str) -> tuple[MergeTable, WordCodes]:
    """The coder of a Python worker, which keeps its remembered words from task to task."""
    table = MergeTable(tokenizer_file)
    return table, WordCodes(table.encode_words, special_tokens(tokenizer_file))


def encode_texts(documents: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``documents`` with the ids of whole texts, as little-endian unsigned 32-bit values; a null or empty text has none.

    ``tokenizer_file`` must be readable on all executors.  A column already named
    ``ids_col`` is replaced."""
    documents = documents.drop(ids_col)
    place = documents.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, coder = _coder(tokenizer_file)
        for batch in batches:
            for start, texts in text_slices(batch.column(place)):
                rows = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, id_lists(*coder.encode(texts))], names=[*batch.schema.names, ids_col])

    return documents.mapInArrow(encode, T.StructType([*documents.schema.fields, T.StructField(ids_col, T.BinaryType())]))


def decode_texts(encoded: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the texts of its ids: the vocabulary's tokens, word ends marked, with a space between each two.

    Null ids give an empty text, and ids outside the vocabulary are passed over.  A
    column already named ``text_col`` is replaced."""
    encoded = encoded.drop(text_col)
    place = encoded.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, _ = _coder(tokenizer_file)
        for batch in batches:
            for start, lists in text_slices(batch.column(place)):
                rows = batch.slice(start, len(lists))
                yield pa.RecordBatch.from_arrays([*rows.columns, table.decode(lists)], names=[*batch.schema.names, text_col])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField(text_col, T.StringType())]))


def run_byte_pairs(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of its ids, and digests of the ids and of the decoded text."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(documents, tokenizer_file).select("doc_id", "token_ids")
    return decode_texts(encoded, tokenizer_file).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
