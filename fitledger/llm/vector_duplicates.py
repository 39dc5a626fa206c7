"""Near-duplicate vectors by exact comparison of all vectors of a label.

Equal vectors are compared as one.  Those of a label are dealt to parts of bounded
size, and each pair of parts is compared by a task of its own as a product of two
matrices.  A vector is thus sent once for each part of its label, which is once for
labels that fit in a part, however the vectors lie.  A task returns a row for each
vector with links, not for each link.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.graph import edge_components, split_join
from ..sources.sinks import cut_lineage


@dataclass(frozen=True)
class VectorRules:
    """Least cosine of a link; vector components in a part."""

    cosine: float = 0.93
    part_components: int = 1 << 22


def usable(vector: str) -> str:
    """SQL for vectors that have a direction: not null or zero, without null or non-finite components."""
    finite = f"forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return f"coalesce({vector} IS NOT NULL AND {finite} AND exists({vector}, x -> x != 0), false)"


def near_duplicate_vectors(
    vectors: DataFrame, rules: VectorRules = VectorRules(), id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, reaches ``rules.cosine``.

    Returns (id_col, n_links, component_id, kept) for every row: how many other
    vectors it is linked with, the least id reachable by links, and whether it is
    that vector.  Equal vectors are joined as one and counted as many.  Rows
    without a label or a usable vector are linked with nothing.  Vectors of
    different lengths are never linked.  Ids must be unique."""
    vector = F.col(vector_col)
    if vectors.schema[vector_col].dataType != T.ArrayType(T.FloatType()):
        vector = vector.cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("v"))
    rows = rows.withColumn("v", F.when(F.expr(usable("v")) & F.col("label").isNotNull() & F.col("id").isNotNull(), F.col("v")))
    # Lengths are part of the label, so that a label's vectors always fit together.
    rows = rows.withColumn("label", F.concat_ws(":", F.size("v"), "label"))
    # Joining by a digest spares sending every vector again.
    rows = rows.withColumn("key", F.when(F.col("v").isNotNull(), F.unhex(F.sha2(F.concat_ws(":", "label", F.col("v").cast("string")), 256))))
    distinct = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.any_value("label").alias("label"), F.any_value("v").alias("v")
    )
    distinct = cut_lineage(distinct)
    joined = cut_lineage(_pairs_of_parts(distinct, rules).groupBy("label", "a", "b").applyInArrow(_joiner(rules), "rep long, links long, root long"))
    links = joined.groupBy("rep").agg(F.sum("links").alias("links"))
    components = edge_components(joined.where("rep != root"), "rep", "root").withColumnRenamed("node", "rep")
    found = distinct.select("key", "rep", "copies").join(links, "rep", "left").join(components, "rep", "left")
    found = found.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "rep").alias("component_id"))
    result = split_join(rows.select("id", "key"), found, "key", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def _pairs_of_parts(distinct: DataFrame, rules: VectorRules) -> DataFrame:
    """Vectors dealt to the pairs (a, b) of their label's parts, a <= b, that hold their own part."""
    parts = distinct.groupBy("label").agg(F.ceil(F.sum(F.size("v")) / rules.part_components).cast("int").alias("parts"))
    rows = split_join(distinct.select("label", "rep", "copies", "v"), parts, "label")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select("label", "rep", "copies", "v", "part", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    # The work grows with the square of the rows, so small partitions must not be merged.
    return rows.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), "label", "a", "b")


def _unit(v: np.ndarray) -> np.ndarray:
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _joiner(rules: VectorRules, tile: tuple[int, int] = (1024, 2048)):
    def join(table: pa.Table) -> pa.Table:
        rep, copies, part = (table[c].to_numpy() for c in ("rep", "copies", "part"))
        v = _unit(_matrix(table["v"]).astype(np.float64))
        rough = v.astype(np.float32)
        margin = (v.shape[1] + 8) * 2.0**-22  # more than the error of a product in single precision
        left, right = np.flatnonzero(part == table["a"][0].as_py()), np.flatnonzero(part == table["b"][0].as_py())
        same = table["a"][0] == table["b"][0]
        links, root = np.zeros(len(rep)), np.arange(len(rep))
        for start in range(0, len(left), tile[0]):
            own = left[start : start + tile[0]]
            for first in range(start if same else 0, len(right), tile[1]):
                other = right[first : first + tile[1]]
                near = (rough[own] @ rough[other].T).ravel()
                found = np.flatnonzero(near >= rules.cosine - margin)
                if (near[found] < rules.cosine + margin).any():
                    found = np.flatnonzero(v[own] @ v[other].T >= rules.cosine)
                i, j = own[found // len(other)], other[found % len(other)]
                if same:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    links += np.bincount(i, copies[j], len(rep)) + np.bincount(j, copies[i], len(rep))
                    root = _connected(root, i, j)
        linked = links > 0
        return pa.table({"rep": rep[linked], "links": links[linked].astype(np.int64), "root": rep[root[linked]]})

    return join


def _connected(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root``, which names one member of each group, after connecting the groups of each ``i`` and ``j``."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        root[np.maximum(a, b)] = np.minimum(a, b)
        while (root[root] != root).any():
            root = root[root]


def run_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with the same label, from a cosine of 0.93."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
