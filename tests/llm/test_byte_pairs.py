"""Byte-pair coding against the tokenizer's own coder, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from fitledger.llm.byte_pairs import decode_texts, encode_texts, run_byte_pairs
from fitledger.llm.packing import pack_documents

ODD_TEXTS = [
    None, "", " \t\n", "Hello, World! don't stop", "a<|endoftext|>b <|ENDOFTEXT|>", "<|startoftext|><|endoftext|>",
    "é ́x ΑΣ İ ﬁ ½ 日本語 🎉👨‍👩‍👧 a\x00b", "x" * 3000, "ab" * 200, "the the", "the the",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def random_texts(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    letters = "aaabcdethéÉß'’ \n\t Σς日🎉0123.,!<|>İıḰ̀가"
    return ["".join(pick.choice(letters) for _ in range(pick.randrange(80))) for _ in range(count)]


def test_ids_and_texts_equal_the_tokenizers(spark, vocabulary):
    texts = ODD_TEXTS + random_texts(4, 2000)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "decoded")
    coded = encode_texts(rows, vocabulary).withColumnRenamed("decoded", "n")
    tokenizer = Tokenizer.from_file(vocabulary)
    for row in decode_texts(coded, vocabulary).collect():
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert [int.from_bytes(row.token_ids[i : i + 4], "little") for i in range(0, len(row.token_ids), 4)] == expected, row.text
        assert row.decoded == tokenizer.decode(expected, skip_special_tokens=False)


def test_unknown_ids_are_passed_over(spark, vocabulary):
    ids = b"".join(i.to_bytes(4, "little") for i in (320, 4_000_000_000, 321))
    rows = spark.createDataFrame([(bytearray(ids),), (None,)], "token_ids binary")
    assert [r.decoded for r in decode_texts(rows, vocabulary).collect()] == ["a</w> b</w>", ""]


def test_no_texts_have_no_codes(spark, vocabulary):
    assert encode_texts(spark.createDataFrame([], "text string"), vocabulary).count() == 0


def test_digests_of_a_folder(spark, scratch, vocabulary):
    spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").write.parquet(str(scratch / "documents.parquet"))
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = set()
    for i, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        stored = b"".join(x.to_bytes(4, "little") for x in ids)
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.add((i, len(ids), hashlib.sha256(stored).hexdigest(), hashlib.sha256(decoded).hexdigest()))
    assert {tuple(r) for r in run_byte_pairs(spark, str(scratch)).collect()} == expected


def test_packed_ids_are_the_tokenizers_and_each_has_one_place(spark, vocabulary):
    texts = [*ODD_TEXTS, "word " * 9000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(vocabulary)
    joined: dict[int, bytes] = {}
    taken: dict[int, list[tuple[int, int]]] = {}
    for p in sorted(pack_documents(rows, vocabulary).collect(), key=lambda p: (p.doc_id, p.start)):
        assert len(joined.get(p.doc_id, b"")) == 4 * p.start
        joined[p.doc_id] = joined.get(p.doc_id, b"") + p.ids
        taken.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert joined[i] == b"".join(x.to_bytes(4, "little") for x in ids)
    for pieces in taken.values():
        filled = 0
        for offset, length in sorted(pieces):
            assert offset == filled
            filled += length
        assert filled <= 4096
