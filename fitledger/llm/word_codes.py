"""Token ids of whole texts from those of their words, each different word being encoded once."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .words import located_words, word_bytes

# The characters that a byte-level vocabulary writes for bytes without a printable one.
BYTE_NAMES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
# A word of Latin letters and closing marks, which tokenizers only lower-case and split in two.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@[-`{-~]*)")


def special_tokens(tokenizer_file: str) -> dict[str, int]:
    """The strings that a tokenizer file gives an id of their own wherever they stand in a raw text."""
    with open(tokenizer_file, encoding="utf-8") as source:
        return {t["content"]: t["id"] for t in json.load(source)["added_tokens"]}


class WordCodes:
    """Encodes text columns for a vocabulary that splits at white space and ignores case.

    A text's ids are then those of its words in order, so ``encode_words`` (from
    words to the number of ids of each and all ids joined) sees each different word
    once.  Words are remembered by their hash, at most ``remembered`` before a text
    column is encoded.  ``special`` strings are cut out of the raw texts first."""

    def __init__(
        self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], special: dict[str, int], remembered: int = 600_000
    ):
        self.encode_words = encode_words
        self.special = special
        self.pattern = "|".join(re.escape(s) for s in sorted(special, key=len, reverse=True))
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, dtype=np.uint64)
        self.starts, self.sizes = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.int32)

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The texts cut at special strings, the special id after each segment (-1 for none) and each text's last segment."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.special or not pc.any(pc.match_substring_regex(texts, self.pattern)).as_py():
            return texts, np.full(len(texts), -1), np.arange(len(texts))
        segments, after, last = [], [], []
        for text in texts.to_pylist():
            parts = re.split(f"({self.pattern})", text)
            segments += parts[::2]
            after += [*[self.special[s] for s in parts[1::2]], -1]
            last.append(len(segments) - 1)
        return pa.array(segments, pa.large_string()), np.array(after), np.array(last)

    def _places(self, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.words, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        inside = at < len(self.words)
        known[inside] = self.words[at[inside]] == distinct[inside]
        return at, known

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        sizes, pool = self.encode_words([w.decode() for w in words])
        words_now = np.concatenate([self.words, hashes])
        order = np.argsort(words_now, kind="stable")
        self.words = words_now[order]
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.pool = np.concatenate([self.pool, pool.astype(np.int32)])

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id`` if given, and the texts' offsets in them."""
        segments, closing, last = self._segments(texts)
        if end_id is not None:
            closing[last] = end_id
        hashes, offsets, data, begins = located_words(segments)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.words) > self.remembered:
            self._forget()
        at, known = self._places(distinct)
        if not known.all():
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(segments).to_numpy(zero_copy_only=False))])
            self._learn(distinct[~known], word_bytes(data, ends, begins, first[~known]))
            at, _ = self._places(distinct)
        # The id that closes a segment stands as one more word, behind the pool.
        pool = np.concatenate([self.pool, closing.astype(np.int32)])
        starts = np.insert(self.starts[at][inverse], offsets[1:], len(self.pool) + np.arange(len(closing)))
        sizes = np.insert(self.sizes[at][inverse], offsets[1:], closing >= 0)
        after = np.cumsum(sizes)
        ids = pool[np.arange(after[-1] if len(after) else 0) + np.repeat(starts - after + sizes, sizes)]
        return ids, np.concatenate([[0], after[offsets[1:] + np.arange(len(closing))][last]]).astype(np.int64)


def id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of ids as little-endian unsigned 32-bit values, one binary value for each run."""
    # At most 2 GB a column: callers encode slices of a few megabytes, or one long text.
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
    )
