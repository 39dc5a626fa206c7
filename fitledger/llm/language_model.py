"""Score texts by a word-pair language model of the whole corpus.

Texts are dealt to blocks.  A block sends its different words and word pairs, with
their counts in training texts, to shards by hash.  A shard adds the counts of all
blocks, builds an Elias-Fano trie of its pairs and answers every block with a
count for each word and one byte for each pair, in the order they were sent, and
the counts of the few pairs too frequent for a byte.  The block then adds up its
texts' probabilities.  So no task holds the whole model, it is never broadcast, and
each pair crosses the network once for each block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage
from .ngram_trie import NgramTrie, pair_count
from .words import mix, word_hashes


@dataclass(frozen=True)
class ModelRules:
    """Text bytes in a block, and how many tokens the single-word model weighs in a context.

    There are as many shards as blocks, and a request for each block and shard.  So that
    requests grow with the corpus and not with its square, there is at most one for so
    many text bytes, and beyond some 30 GB of text a block grows with the corpus's root
    (to about 650 MB at 100 TB, which a task then has to hold several times over)."""

    block_bytes: int = 12 << 20
    request_bytes: int = 4096
    prior_tokens: float = 100.0


_END = np.uint64(1)
_SPREAD = np.uint64(8)  # a frequent context's successors lie in so many shards
_REQUEST = "shard int, block int, words binary, word_counts binary, contexts binary, sizes binary, successors binary, pair_counts binary"
_ANSWER = "block int, shard int, word_counts binary, pair_values binary, frequent_counts binary, tokens long, vocabulary long"


@dataclass
class _Block:
    """The different words and pairs of some texts: ``token_word`` and ``token_pair`` lead from tokens to them."""

    words: np.ndarray
    token_word: np.ndarray
    pairs: np.ndarray
    token_pair: np.ndarray
    text_of: np.ndarray

    def shard_order(self, shards: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each shard its words and its pairs, each in order."""
        context, successor = self.words[self.pairs[0]], self.words[self.pairs[1]]
        lots = (self.words % np.uint64(shards), (mix(context) + successor % _SPREAD) % np.uint64(shards))
        orders = []
        for lot in lots:
            order = np.argsort(lot.astype(np.int32), kind="stable")
            orders.append(np.split(order, np.searchsorted(lot[order], np.arange(1, shards, dtype=np.uint64))))
        return orders[0], orders[1]


def _read_block(texts: pa.ChunkedArray) -> _Block:
    hashes, offsets = word_hashes(pa.concat_arrays(texts.cast(pa.large_string()).chunks))
    # Every text ends with an end token, which is also the context of the next one's first word.
    tokens = np.insert(hashes, offsets[1:], _END)
    words, token_word = np.unique(np.append(tokens, _END), return_inverse=True)
    before = np.concatenate([token_word[-1:], token_word[:-2]])
    token_word = token_word[:-1]
    pairs, token_pair = np.unique(before * len(words) + token_word, return_inverse=True)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 1)
    return _Block(words, token_word, np.stack(np.divmod(pairs, len(words))), token_pair, text_of)


def _asker(shards: int):
    def ask(table: pa.Table) -> pa.Table:
        block = _read_block(table["text"])
        train = table["train"].to_numpy()[block.text_of]
        word_counts = np.bincount(block.token_word[train], minlength=len(block.words)).astype(np.uint32)
        pair_counts = np.bincount(block.token_pair[train], minlength=block.pairs.shape[1]).astype(np.uint32)
        rows = []
        for shard, (words, pairs) in enumerate(zip(*block.shard_order(shards), strict=True)):
            context, successor = block.pairs[:, pairs]
            first = np.flatnonzero(np.diff(context, prepend=-1))
            arrays = (
                block.words[words], word_counts[words], block.words[context[first]],
                np.diff(np.append(first, len(context))).astype(np.uint32), block.words[successor], pair_counts[pairs],
            )
            rows.append((shard, table["block"][0].as_py(), *(a.tobytes() for a in arrays)))
        names = [c.split()[0] for c in _REQUEST.split(", ")]
        types = [pa.int32(), pa.int32()] + [pa.binary()] * 6
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, zip(*rows, strict=True), types, strict=True)})

    return ask


def _answer(table: pa.Table) -> pa.Table:
    def read(column: str, kind) -> list[np.ndarray]:
        return [np.frombuffer(x.as_py(), dtype=kind) for x in table[column]]

    words = read("words", np.uint64)
    distinct, place = np.unique(np.concatenate(words), return_inverse=True)
    totals = np.bincount(place, weights=np.concatenate(read("word_counts", np.uint32)), minlength=len(distinct)).astype(np.int64)
    contexts = [np.repeat(c, n) for c, n in zip(read("contexts", np.uint64), read("sizes", np.uint32), strict=True)]
    successors = read("successors", np.uint64)
    counts = np.concatenate(read("pair_counts", np.uint32))
    context, successor = np.concatenate(contexts)[counts > 0], np.concatenate(successors)[counts > 0]
    order = np.lexsort((successor, context))
    context, successor = context[order], successor[order]
    first = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (successor[1:] != successor[:-1])])) if len(order) else order
    sums = np.add.reduceat(counts[counts > 0][order].astype(np.int64), first) if len(order) else order
    trie = NgramTrie(context[first], successor[first], sums)
    word_ends = np.cumsum([len(w) for w in words])[:-1]
    blocks = table.num_rows
    values, frequent_counts = zip(*(trie.lookup(c, s) for c, s in zip(contexts, successors, strict=True)), strict=True)
    return pa.table({
        "block": table["block"],
        "shard": table["shard"],
        "word_counts": pa.array([totals[p].tobytes() for p in np.split(place, word_ends)], pa.binary()),
        "pair_values": pa.array([v.tobytes() for v in values], pa.binary()),
        "frequent_counts": pa.array([c.tobytes() for c in frequent_counts], pa.binary()),
        "tokens": np.array([totals.sum()] + [0] * (blocks - 1), dtype=np.int64),
        "vocabulary": np.array([(totals > 0).sum()] + [0] * (blocks - 1), dtype=np.int64),
    })


_SCORES = "id long, n_tokens long, n_known long, base_score double, score double"


def _scorer(shards: int, tokens: int, vocabulary: int, rules: ModelRules):
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = _read_block(texts["text"])
        counts, seen = np.zeros(len(block.words), dtype=np.int64), np.zeros(block.pairs.shape[1])
        words, pairs = block.shard_order(shards)
        for shard, own_counts, values, frequent in zip(*(answers[c] for c in ("shard", "word_counts", "pair_values", "frequent_counts")), strict=True):
            counts[words[shard.as_py()]] = np.frombuffer(own_counts.as_py(), dtype=np.int64)
            seen[pairs[shard.as_py()]] = pair_count(np.frombuffer(values.as_py(), dtype=np.uint8), np.frombuffer(frequent.as_py()))
        single = (counts + 1) / (tokens + vocabulary + 1)
        before, word = block.pairs
        # A context's counts add up to its own count, so the probabilities of all successors add up to 1.
        pair = (np.minimum(seen, counts[before]) + rules.prior_tokens * single[word]) / (counts[before] + rules.prior_tokens)

        def total(each: np.ndarray) -> np.ndarray:
            return np.bincount(block.text_of, weights=each, minlength=texts.num_rows)

        return pa.table({
            "id": texts["id"],
            "n_tokens": np.bincount(block.text_of, minlength=texts.num_rows).astype(np.int64),
            "n_known": total(counts[block.token_word] > 0).astype(np.int64),
            "base_score": total(np.log10(single)[block.token_word]),
            "score": total(np.log10(pair)[block.token_pair]),
        })

    return score


def score_texts(documents: DataFrame, train: Column, rules: ModelRules = ModelRules(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of those for which ``train`` holds.

    Returns (id_col, n_tokens, n_known, train_tokens, base_score, score) for each
    row.  Words are lower-cased (A-Z) and each text ends with an end token; a null
    or empty text is that token alone.  ``base_score`` uses single words with one
    added to each count.  ``score`` also uses the word before, with the single-word
    probability as prior; after each word, the probabilities of all training words and
    of any other one add up to 1, but for the rounding of counts above 32."""
    rows = documents.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train")
    )
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    shards = int(size // max(rules.block_bytes, (size * rules.request_bytes) ** 0.5)) + 1
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(shards)).cast("int")).groupBy("block")
    answers = cut_lineage(blocks.applyInArrow(_asker(shards), _REQUEST).groupBy("shard").applyInArrow(_answer, _ANSWER))
    tokens, vocabulary = answers.agg(F.sum("tokens"), F.sum("vocabulary")).first()
    scored = blocks.cogroup(answers.groupBy("block")).applyInArrow(_scorer(shards, tokens or 0, vocabulary or 0, rules), _SCORES)
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens or 0).cast("long").alias("train_tokens"), "base_score", "score")


def run_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a model of six sevenths of all documents; the others are held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
