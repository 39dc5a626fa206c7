"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return); A-Z count as a-z.  Equal words have
equal hashes; two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLAB_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_constants(count: int, seed: int) -> np.ndarray:
    """``count`` fixed odd multipliers that look random."""
    start = np.uint64((seed * 0xD1B54A32D192ED03) & _MASK)
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_BASE) + start) | np.uint64(1)


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# The value of each byte in a word's hash: upper case as lower case, white space as nothing.
_BYTE_VALUE = odd_constants(256, seed=1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BYTE_VALUE[_SPACE] = 0

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for slabs of up to ``size`` bytes."""
    length = max(_SLAB_BYTES, 1 << (size - 1).bit_length())
    if length > _SLAB_BYTES:
        return _make_powers(length)
    if length not in _powers:
        _powers[length] = _make_powers(length)
    return _powers[length]


def _make_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of at most ``max_bytes`` (a longer text comes alone), with their first row."""
    return _slices(texts, pc.binary_length(texts), max_bytes)


def list_slices(lists: pa.Array, max_values: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of lists into runs of rows of at most ``max_values`` values (a longer list comes alone), with their first row."""
    return _slices(lists, pc.list_value_length(lists), max_values)


def _slices(column: pa.Array, lengths: pa.Array, most: int) -> Iterator[tuple[int, pa.Array]]:
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)])
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield start, column.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (with the total at the end).

    A null text has no words."""
    hashes, offsets, _, _ = located_words(texts)
    return hashes, offsets


def located_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``word_hashes`` with the texts' joined UTF-8 bytes and each word's first byte in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), np.zeros(len(texts) + 1, dtype=np.int64), none.astype(np.uint8), none
    data = np.frombuffer(data_buffer, dtype=np.uint8)[first:last]
    offsets = offsets - first
    hashes, starts, at = [], [], 0
    while at < len(data):
        stop = _slab_end(data, offsets, at)
        h, s = _slab_words(data[at:stop], offsets[(offsets >= at) & (offsets < stop)] - at)
        hashes.append(h)
        starts.append(s + at)
        at = stop
    begins = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(begins, offsets), data, begins


def word_bytes(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray, chosen: np.ndarray) -> list[bytes]:
    """The chosen words' bytes; ``offsets`` are the texts' ends in ``data``, where words end too."""
    breaks = np.sort(np.concatenate([np.flatnonzero(_SPACE[data]), offsets]))
    first = begins[chosen]
    last = breaks[np.searchsorted(breaks, first, "right")]
    view = memoryview(data)
    return [bytes(view[a:b]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]


def _slab_end(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """End of the slab that starts at ``at``: a text's end if there is one in reach, else a white space."""
    stop = at + _SLAB_BYTES
    if stop >= len(data):
        return len(data)
    text_end = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
    if text_end > at:
        return text_end
    spaces = np.flatnonzero(_SPACE[data[at:stop]])
    if len(spaces):
        return at + int(spaces[-1]) + 1
    text_end = int(offsets[np.searchsorted(offsets, stop, "right")])
    spaces = np.flatnonzero(_SPACE[data[stop:text_end]])
    return stop + int(spaces[0]) + 1 if len(spaces) else text_end


def _slab_words(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins[text_starts] = word[text_starts]
    begins = np.flatnonzero(begins)
    if not len(begins):
        return np.zeros(0, dtype=np.uint64), begins
    powers, inverses = _power_tables(len(data))
    sums = np.add.reduceat(_BYTE_VALUE[data] * powers[: len(data)], begins)
    return mix(sums * inverses[begins]), begins


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, in order, and the offsets of the texts in them.

    A text with fewer words has one shingle, its whole sequence; a text without words has none."""
    counts = np.diff(offsets)
    position = np.arange(len(words))
    end = np.repeat(offsets[1:], counts)
    total = np.zeros(len(words), dtype=np.uint64)
    for j, factor in enumerate(odd_constants(size, seed=2)):
        reach = len(words) - j
        if reach <= 0:
            break
        total[:reach] += np.where(position[:reach] + j < end[:reach], words[j:] * factor, np.uint64(0))
    whole = np.repeat(offsets[:-1], counts) == position
    keep = (position + size <= end) | (whole & (end - position < size))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(counts - size + 1, 1), 0))])
