"""Encode and decode text with a SentencePiece vocabulary of merged pieces.

An Aho-Corasick automaton finds all pieces that end at each character; following
its output links from the longest to the shortest, a single pass keeps for each
position the piece that ends the best segmentation up to there.  For a vocabulary
built by merging, the best segmentation is the one that applying the merges by
score would leave.  It is known by its neighbours alone: merging must not join
anything across the border of two adjacent pieces.  Characters without a piece are
written as their UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .words import list_slices, text_slices

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"


class PieceDecoder:
    """The pieces of one vocabulary file and the texts that they spell."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.bytes_of = {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.piece_of = {i: model.id_to_piece(i) for i in ids if i not in special and i not in self.bytes_of}
        self.score_of = {p: model.get_score(i) for i, p in self.piece_of.items()}
        # The UTF-8 bytes of every id, and none for all other numbers.
        spelled = [self.bytes_of.get(i) or self.piece_of.get(i, "").encode() for i in ids]
        self.spelled = pa.array([*spelled, b""], pa.large_binary())

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that form no character are replaced, ids without a piece are left out."""
        ids = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
        known = (ids >= 0) & (ids < len(self.spelled) - 1)
        spelled = self.spelled.take(pa.array(np.where(known, ids, len(self.spelled) - 1)))
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
        joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), spelled), pa.scalar(b"", pa.large_binary()))
        return pa.array([t.as_py().decode(errors="replace").replace(SPACE, " ").removeprefix(" ") for t in joined], pa.string())


class PieceCoder(PieceDecoder):
    """Encoder and decoder of one vocabulary file; words seen before are remembered, up to ``remembered``."""

    def __init__(self, model_file: str, remembered: int = 500_000):
        super().__init__(model_file)
        self.byte_ids = {b[0]: i for i, b in self.bytes_of.items()}
        self.id_of = {p: i for i, p in self.piece_of.items()}
        self.borders: dict[int, bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.remembered = remembered
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            if self._merged(piece) == [piece]:  # others never result from merging
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.parts = re.compile(self._part_pattern())

    def _part_pattern(self) -> str:
        """Parts of a text that merges can't join, because no piece has characters of two of them."""
        inner = [p.lstrip(SPACE) for p in self.id_of]
        if any(SPACE in p for p in inner):
            return r"(?s).+"
        if any(re.search(f"[{LATIN}][^{LATIN}]|[^{LATIN}][{LATIN}]", p) for p in inner):
            return f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        return f"{SPACE}*(?:[{LATIN}]+|[^{LATIN}{SPACE}]+)|{SPACE}+"

    def _merged(self, text: str) -> list[str]:
        """The pieces that are left of a short text after merging, best score first and leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score_of.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _border(self, left: int, right: int) -> bool:
        """Whether merging the text of two adjacent pieces leaves just them."""
        pair = [self.piece_of[left], self.piece_of[right]]
        if len(self.borders) > 1_000_000:
            self.borders.clear()
        known = self.borders[left << 32 | right] = self._merged("".join(pair)) == pair
        return known

    def _segment(self, word: str) -> tuple[int, ...]:
        # The piece that ends at each position and its length; none where a character has no piece.
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        borders = self.borders
        for end, piece in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - piece[1]]
                if before is not None:
                    fits = borders.get(before[0] << 32 | piece[0])
                    if not (self._border(before[0], piece[0]) if fits is None else fits):
                        continue
                last[end + 1] = piece
        ids: list[int] = []
        at = len(word)
        while at:
            piece = last[at]
            ids += [piece[0]] if piece else [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
            at -= piece[1] if piece else 1
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, which gets a leading space; an empty text has none."""
        if not text:
            return []
        ids: list[int] = []
        known = self.words
        for word in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            own = known.get(word)
            if own is None:
                if len(known) >= self.remembered:
                    known.clear()
                own = self._segment(word)
                if len(word) <= 64:
                    known[word] = own
            ids += own
        return ids


@lru_cache(maxsize=1)
def _coder(model_file: str) -> PieceCoder:
    """The coder of a Python worker, which keeps its remembered words from task to task."""
    return PieceCoder(model_file)


@lru_cache(maxsize=1)
def _decoder(model_file: str) -> PieceDecoder:
    """What decoding needs, without the encoder's automaton and remembered words."""
    return PieceDecoder(model_file)


def encode_texts(documents: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``documents`` with the piece ids of whole texts; a null or empty text has no ids.

    ``model_file`` must be readable on all executors.  A column already named
    ``ids_col`` is replaced."""
    documents = documents.drop(ids_col)
    place = documents.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model_file)
        for batch in batches:
            for start, texts in text_slices(batch.column(place)):
                ids = [np.array(coder.encode(t.as_py() or ""), dtype=np.int32) for t in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                rows = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*batch.schema.names, ids_col])

    return documents.mapInArrow(encode, T.StructType([*documents.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType()))]))


def decode_texts(encoded: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the texts of its piece ids; null ids give an empty text.

    Rows are decoded a few at a time, as all ids of a batch spelled out at once would
    take many times the batch's memory."""
    encoded = encoded.drop(text_col)
    place = encoded.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(model_file)
        for batch in batches:
            for start, lists in list_slices(batch.column(place)):
                rows = batch.slice(start, len(lists))
                yield pa.RecordBatch.from_arrays([*rows.columns, decoder.decode(lists)], names=[*batch.schema.names, text_col])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField(text_col, T.StringType())]))


def run_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every document, and the SHA-256 digest of the text decoded from them."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(documents, model_file).select("doc_id", "piece_ids")
    return decode_texts(encoded, model_file).selectExpr("doc_id", "size(piece_ids) AS n_pieces", "piece_ids", "sha2(decoded, 256) AS decoded_sha256")
