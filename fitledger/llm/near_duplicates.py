"""Near-duplicate documents by MinHash with tensored banding, confirmed on full word-shingle sets.

Documents with the same set of word shingles are taken together first.  Each
distinct set then gets two small collections of sub-keys, each sub-key a few
minimum hashes; every pair of a first and a second sub-key is a table key.  With
``m`` sub-keys in a collection that makes ``m * m`` tables for the hashing cost
of ``2 * m``.  Two sets meet in a table exactly if they share a sub-key of both
collections, so sub-keys that no other set has are left out before pairing.

Sets that meet in tables form families.  Within a family all full sets are
compared, in blocks of bounded size, and a block returns only enough links to
connect what is linked, so a large group of similar documents gives rows in
proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import edge_components, split_join
from ..sources.sinks import cut_lineage
from .words import mix, odd_constants, shingles, text_slices, word_hashes


@dataclass(frozen=True)
class NearDuplicateRules:
    """When two documents count as near duplicates, and how candidates are found.

    With 3 rows and 11 sub-keys, a pair with a similarity of 0.8 fails to meet
    in any table with a chance of 0.0008, one of 0.9 with 0.000001."""

    shingle_words: int = 5
    similarity_percent: int = 80
    rows_per_subkey: int = 3
    subkeys: int = 11
    block_documents: int = 400


_SIGNATURE = "id long, n_shingles long, set_a long, set_b long, subkeys array<long>"


def near_duplicates(documents: DataFrame, rules: NearDuplicateRules = NearDuplicateRules(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have the given Jaccard similarity, directly or through others.

    Returns (id_col, n_shingles, component_id, kept) for every row: the size of
    its set, the least id of its group and whether it is that document.  A null
    or wordless text has no shingles and is linked with nothing, nor is a row
    with a null id, whose component_id is null; both are kept.  Rows that repeat
    an id count as one document with several texts."""
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signatures = cut_lineage(texts.mapInArrow(_signer(rules), _SIGNATURE))
    same_set = ["n_shingles", "set_a", "set_b"]
    sets = (
        signatures.where("id IS NOT NULL AND n_shingles > 0")
        .groupBy(*same_set)
        .agg(F.min("id").alias("first_id"), F.first("subkeys").alias("subkeys"))
    )
    sets = cut_lineage(sets)
    families = _families(sets, rules)
    links = _confirmed_links(texts, families, rules)
    components = edge_components(links).withColumnRenamed("node", "first_id")
    grouped = sets.drop("subkeys").join(components, "first_id", "left").select(
        F.struct(*same_set).alias("set"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    rows = signatures.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.struct(*same_set)).alias("set"))
    result = split_join(rows, grouped, "set", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return result.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def _signer(rules: NearDuplicateRules):
    hashes = 2 * rules.subkeys * rules.rows_per_subkey

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = odd_constants(hashes, seed=3)
        weights = odd_constants(rules.rows_per_subkey, seed=4)
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                words, offsets = word_hashes(texts)
                values, offsets = shingles(words, offsets, rules.shingle_words)
                filled = np.flatnonzero(np.diff(offsets))
                sizes, set_a, set_b = (np.zeros(len(texts), dtype=np.uint64) for _ in range(3))
                for i in filled:
                    own = np.sort(values[offsets[i] : offsets[i + 1]])
                    own = own[np.concatenate([[True], own[1:] != own[:-1]])]
                    sizes[i], set_a[i], set_b[i] = len(own), own.sum(), mix(own).sum()
                subkeys = np.zeros((len(texts), 2 * rules.subkeys), dtype=np.uint64)
                if len(filled):
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(values * factor, offsets[filled])
                        subkeys[filled, k // rules.rows_per_subkey] += mix(least) * weights[k % rules.rows_per_subkey]
                flat = pa.array(subkeys.ravel().view(np.int64))
                lists = pa.ListArray.from_arrays(np.arange(0, subkeys.size + 1, subkeys.shape[1], dtype=np.int32), flat)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), *(pa.array(x.view(np.int64)) for x in (sizes, set_a, set_b)), lists],
                    names=["id", "n_shingles", "set_a", "set_b", "subkeys"],
                )

    return sign


def _families(sets: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """(id, family): the sets that meet others in a table, with the connected group of such meetings."""
    owned = sets.select("first_id", F.posexplode("subkeys").alias("place", "subkey"))
    owned = owned.select("first_id", F.struct("place", "subkey").alias("own"))
    shared = owned.groupBy("own").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("own")
    left = F.col("own.place") < rules.subkeys
    halves = (
        split_join(owned, shared, "own")
        .groupBy("first_id")
        .agg(F.collect_list(F.when(left, F.col("own"))).alias("a"), F.collect_list(F.when(~left, F.col("own"))).alias("b"))
    )
    keys = halves.select("first_id", "b", F.explode("a").alias("x")).select("first_id", "x", F.explode("b").alias("y"))
    keys = cut_lineage(keys.select("first_id", F.xxhash64("x.place", "x.subkey", "y.place", "y.subkey").alias("table_key")))
    tables = keys.groupBy("table_key").agg(F.min("first_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    meetings = split_join(keys, tables.select("table_key", "least"), "table_key").where("first_id != least")
    return edge_components(meetings, "first_id", "least").select(F.col("node").alias("id"), F.col("component_id").alias("family"))


def _confirmed_links(texts: DataFrame, families: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """(src, dst) links between documents of a family whose full sets are similar enough."""
    families = cut_lineage(families)
    tasks = max(1, families.count() // rules.block_documents)
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / rules.block_documents).cast("int").alias("parts"))
    placed = split_join(families, sizes, "family").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    members = texts.join(placed, "id")
    # A family of several parts has a block for each pair of parts; small families share a task.
    pairs = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "id", "text", "part", "family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    gathered = F.when(F.col("high") > 0, F.xxhash64("family", "low", "high")).otherwise(F.pmod(F.xxhash64("family"), F.lit(tasks)))
    return pairs.withColumn("task", gathered).groupBy("task").applyInArrow(_comparer(rules), "src long, dst long")


def _comparer(rules: NearDuplicateRules):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("family", "low", "high", "id")])
        ids, part, low, high, family = (table[c].to_numpy() for c in ("id", "part", "low", "high", "family"))
        sets: list[np.ndarray] = []
        for _, some in text_slices(pa.concat_arrays(table["text"].cast(pa.large_string()).chunks)):
            values, offsets = shingles(*word_hashes(some), rules.shingle_words)
            sets += [np.unique(values[offsets[i] : offsets[i + 1]]) for i in range(len(some))]
        changes = np.flatnonzero((np.diff(family) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        src, dst = [], []
        for rows in np.split(np.arange(len(ids)), changes):
            if len(rows) < 2:
                continue
            linked = similar_sets([sets[i] for i in rows], rules.similarity_percent)
            if low[rows[0]] != high[rows[0]]:
                linked &= part[rows][:, None] != part[rows][None, :]
            roots = connect(linked)
            joined = np.flatnonzero(roots != np.arange(len(rows)))
            src.append(ids[rows[joined]])
            dst.append(ids[rows[roots[joined]]])
        none = np.zeros(0, dtype=np.int64)
        return pa.table({"src": np.concatenate([none, *src]), "dst": np.concatenate([none, *dst])})

    return compare


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets (sorted distinct values) share at least ``percent`` of their union, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    counts = np.diff(np.append(starts, len(values)))
    column = np.repeat(np.cumsum(counts > 1) - 1, counts)
    shared = np.repeat(counts > 1, counts)
    column, owner = column[shared], owner[shared]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    width = 1 << 16
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        present = np.zeros((len(sets), -(-min(width, int(column[-1]) + 1 - at) // 64) * 64), dtype=bool)
        present[owner[a:b], column[a:b] - at] = True
        bits = np.packbits(present, axis=1).view(np.uint64)
        for i in range(len(sets)):
            common[i] += np.bitwise_count(bits & bits[i]).sum(axis=1, dtype=np.int64)
    union = sizes[:, None] + sizes[None, :] - common
    linked = (100 * common >= percent * union) & (common > 0)
    np.fill_diagonal(linked, False)
    return linked


def connect(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row of its connected group."""
    roots = np.full(len(linked), -1)
    for i in range(len(linked)):
        if roots[i] < 0:
            roots[i] = i
            fresh = np.array([i])
            while len(fresh):
                reached = linked[fresh].any(axis=0) & (roots < 0)
                roots[reached] = i
                fresh = np.flatnonzero(reached)
    return roots


FOUR_WORDS = NearDuplicateRules(shingle_words=4)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on sets of four-word shingles with a similarity of 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), FOUR_WORDS)
