"""Pack tokenised documents into training sequences of a fixed length.

Documents are dealt at random into groups.  Within a group a document longer than
a sequence is cut into full sequences and a rest; the rests are packed first-fit
decreasing, the first sequence with enough room being found in a tournament tree
over the sequences' free room.  Groups are packed independently, so the work
spreads over all tasks and none needs the whole corpus.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .word_codes import BYTE_NAMES, PLAIN, WordCodes, id_lists, special_tokens
from .words import text_slices


@dataclass(frozen=True)
class PackingRules:
    """Sequence length, the id that ends a document, and how many documents or text bytes make a group."""

    sequence_tokens: int = 4096
    end_id: int = 2
    group_documents: int = 8192
    group_bytes: int = 24 << 20


PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame, tokenizer_file: str, rules: PackingRules = PackingRules(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut documents into pieces and give each a place in a sequence.

    Returns a row for each piece: its document's id (null if the row has none),
    the number of the document's ids before it, its ids as little-endian unsigned
    32-bit values (which training loaders map as they are), the document's length
    in ids, its sequence and the offset in it.  Every document ends with
    ``end_id``, so a null or empty text is a single id.  Repeated rows are packed
    as often as they occur.  ``tokenizer_file`` must be readable on all executors.

    Groups follow a random deal of rows to partitions, which Spark repeats alike
    when a lost task runs again."""
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts).mapInArrow(_packer(tokenizer_file, rules), PIECES)


def training_sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, ids (its pieces' ids in order) and the documents and lengths of its pieces."""
    ordered = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("p"))
    return ordered.select(
        "sequence_id",
        F.aggregate("p.ids", F.lit(b""), lambda so_far, ids: F.concat(so_far, ids)).alias("ids"),
        F.col("p.doc_id").alias("doc_ids"),
        F.transform("p.ids", lambda ids: (F.octet_length(ids) / 4).cast("int")).alias("lengths"),
    )


def _packer(tokenizer_file: str, rules: PackingRules):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 40
        for doc_ids, texts in _groups(batches, rules):
            ids, offsets = encoder.encode(texts, rules.end_id)
            table, used = _pack_group(doc_ids, ids, offsets, sequence, rules.sequence_tokens)
            sequence += used
            yield from table.to_batches(max_chunksize=2048)

    return pack


def _groups(batches: Iterator[pa.RecordBatch], rules: PackingRules) -> Iterator[tuple[pa.Array, pa.Array]]:
    ids, texts, rows, size = [], [], 0, 0
    for batch in batches:
        for start, some in text_slices(batch.column(1)):
            if rows and (rows + len(some) > rules.group_documents or size + some.nbytes > rules.group_bytes):
                yield pa.concat_arrays(ids), pa.concat_arrays(texts)
                ids, texts, rows, size = [], [], 0, 0
            ids.append(batch.column(0).slice(start, len(some)))
            texts.append(some.cast(pa.large_string()))
            rows += len(some)
            size += some.nbytes
    if rows:
        yield pa.concat_arrays(ids), pa.concat_arrays(texts)


class TokenizerWords:
    """The ids of words by a tokenizer that splits at white space and ignores case."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model

    def _run_ids(self, run: str) -> list[int]:
        if not run.isascii():
            run = run.encode().decode("latin-1").translate(BYTE_NAMES)
        return [t.id for t in self.model.tokenize(run)]

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids joined.

        The vocabulary's merges are applied to plain words directly; any other
        word takes the tokenizer's whole way, which is slower by several times."""
        runs = [PLAIN.fullmatch(w) for w in words]
        marks = {x: self._run_ids(x) if x else [] for x in {m[2] for m in runs if m}}
        ids = [(self._run_ids(m[1].lower()) if m[1] else []) + marks[m[2]] if m else None for m in runs]
        others = [i for i, m in enumerate(runs) if not m]
        for i, e in zip(others, self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False), strict=True):
            ids[i] = e.ids
        sizes = np.array([len(x) for x in ids])
        return sizes, np.fromiter(itertools.chain.from_iterable(ids), dtype=np.int32, count=int(sizes.sum()))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordCodes:
    """The encoder of a Python worker, which keeps its remembered words from task to task."""
    return WordCodes(TokenizerWords(tokenizer_file), special_tokens(tokenizer_file))


def _pack_group(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, first_sequence: int, capacity: int) -> tuple[pa.Table, int]:
    tokens = np.diff(offsets)
    pieces = -(-tokens // capacity)
    doc = np.repeat(np.arange(len(tokens)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    length = np.minimum(tokens[doc] - start, capacity)
    sequence, offset, used = first_fit_decreasing(length, capacity)
    table = pa.table({
        "doc_id": doc_ids.take(pa.array(doc)),
        "start": start,
        "ids": id_lists(ids, np.append(offsets[doc] + start, offsets[-1])),
        "doc_tokens": tokens[doc],
        "sequence_id": sequence + first_sequence,
        "offset": offset,
    })
    return table, used


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset in it of each item, and the number of bins.

    Items are placed from the longest to the shortest, each into the first bin
    with enough room.  ``room`` is a tournament tree: a node holds the most room
    of any bin below it, so a search follows one path from the root to a leaf."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets, int(bins.max()) + 1 if len(lengths) else 0


def run_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; a row for each piece with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(documents, os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
