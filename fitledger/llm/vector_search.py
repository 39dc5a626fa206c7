"""Approximate nearest neighbours by largest inner product, on robustly pruned graphs.

Vectors are dealt at random into shards, and each shard gets a directed graph: a
greedy search proposes neighbours for each vector, and pruning keeps one only if
no kept neighbour is clearly nearer to it, so that edges lead in all directions.
A query walks each shard's graph with a beam of the best vectors met so far; the
shards' answers are ranked together by exact inner products.

A vector gets one more component that gives all vectors of a shard the same
length.  The largest inner product is then the least distance.

Equal vectors are one point of the graph, since pruning would cut all but one of
them off.  A search that finds a point has found all its vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage
from .vector_duplicates import usable


@dataclass(frozen=True)
class GraphRules:
    """Vectors in a shard, edges of a vector, beam widths, how much nearer pruning asks for, queries in a block."""

    shard_vectors: int = 4096
    edges: int = 32
    build_beam: int = 48
    search_beam: int = 128
    relaxation: float = 1.2
    query_block: int = 20_000


def build_index(vectors: DataFrame, rules: GraphRules = GraphRules(), id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable vector with its shard, its point there and the points next to that: (shard, id, place, v, edges).

    Equal vectors of a shard have the same point.
    Vectors that are null, zero or hold null or non-finite components are left out."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = cut_lineage(rows.where(F.expr(usable("v")) & F.col("id").isNotNull()))
    shards = max(1, -(-rows.count() // rules.shard_vectors))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id", "v"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInArrow(_builder(rules), "shard int, id long, place int, v array<double>, edges array<int>")


def search_index(index: DataFrame, queries: DataFrame, k: int = 20, rules: GraphRules = GraphRules()) -> DataFrame:
    """The ``k`` best vectors found for each row of ``queries`` (id, v), without the query itself.

    Returns (query_id, rank, vec_id, score), ranked from 1 by inner product, ties
    by the smaller id.  All shards answer every query; queries come in blocks."""
    index = cut_lineage(index)
    queries = cut_lineage(queries)
    blocks = F.sequence(F.lit(0), F.lit(max(0, queries.count() - 1) // rules.query_block))
    shards = [r[0] for r in index.select("shard").distinct().collect()]
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.size(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.array(*map(F.lit, shards)).cast("array<int>")))
    graphs = index.withColumn("block", F.explode(blocks.cast("array<int>")))
    answers = graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(_searcher(k, rules), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    lists = pa.concat_arrays(table[column].chunks)
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _level(v: np.ndarray) -> np.ndarray:
    """The vectors in single precision, with a component that makes them equally long."""
    v = v / np.abs(v).max()
    squares = (v**2).sum(axis=1)
    return np.concatenate([v, np.sqrt(squares.max() - squares)[:, None]], axis=1).astype(np.float32)


def _squares(differences: np.ndarray) -> np.ndarray:
    """Squared lengths of vectors on the last axis."""
    return np.einsum("...d,...d->...", differences, differences)


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest points met by greedy walks from ``start``, for many queries at once.

    Each round every query follows the edges of its nearest point not yet followed.
    Returns point numbers and distances, nearest first; missing ones are infinitely far."""
    rows = np.arange(len(queries))
    met = np.zeros((len(queries), len(points) + 1), dtype=bool)  # the last column is for missing edges
    best = np.full((len(queries), width), start)
    distance = np.full((len(queries), width), np.inf, dtype=np.float32)
    distance[:, 0] = _squares(points[start] - queries)
    waiting = distance.copy()  # infinite for points already followed
    met[:, start] = True
    while len(rows):
        nearest = waiting[rows].argmin(axis=1)
        there = np.isfinite(waiting[rows, nearest])
        rows, nearest = rows[there], nearest[there]
        if not len(rows):
            break
        waiting[rows, nearest] = np.inf
        ahead = edges[best[rows, nearest]]
        fresh = (ahead >= 0) & ~met[rows[:, None], ahead]
        query, column = np.nonzero(fresh)
        point = ahead[query, column]
        met[rows[query], point] = True
        reached = np.full(fresh.shape, np.inf, dtype=np.float32)
        reached[query, column] = _squares(points[point] - queries[rows[query]])
        better = (reached < distance[rows, -1:]).any(axis=1)  # other queries keep the points they have
        gaining, ahead, reached = rows[better], ahead[better], reached[better]
        all_distance = np.concatenate([distance[gaining], reached], axis=1)
        keep = np.argsort(all_distance, axis=1, kind="stable")[:, :width]
        distance[gaining] = np.take_along_axis(all_distance, keep, axis=1)
        best[gaining] = np.take_along_axis(np.concatenate([best[gaining], ahead], axis=1), keep, axis=1)
        waiting[gaining] = np.take_along_axis(np.concatenate([waiting[gaining], reached], axis=1), keep, axis=1)
    return best, distance


def robust_prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray, count: int, relaxation: float, pruned: int = 0) -> np.ndarray:
    """Up to ``count`` diverse neighbours for each owner among its candidates (-1: none).

    The nearest candidate is kept again and again, and those that it is nearer to
    than the owner is, by the relaxation, are dropped.  The first ``pruned``
    candidates are what an earlier pruning kept for the same owner, so none of them
    drops another, and they are only compared with the rest."""
    vectors = points[candidates]
    distance = np.where(candidates >= 0, _squares(vectors - points[owners][:, None, :]), np.inf)
    distance[candidates == owners[:, None]] = np.inf
    between = np.full((*candidates.shape, candidates.shape[1]), np.inf, dtype=np.float32)
    for k in range(pruned, candidates.shape[1]):
        between[:, k, : k + 1] = between[:, : k + 1, k] = _squares(vectors[:, : k + 1] - vectors[:, k : k + 1])
    kept = np.full((len(owners), count), -1)
    rows = np.arange(len(owners))
    for k in range(count):
        nearest = distance.argmin(axis=1)
        there = np.isfinite(distance[rows, nearest])
        if not there.any():
            break
        kept[there, k] = candidates[rows, nearest][there]
        distance[relaxation**2 * between[rows, nearest] <= distance] = np.inf
        distance[rows, nearest] = np.inf
    return kept


def build_graph(points: np.ndarray, rules: GraphRules) -> tuple[np.ndarray, int]:
    """Edges (-1: none) of each point, and the point nearest to the centre, where searches start."""
    start = int(_squares(points - points.mean(axis=0)).argmin())
    random = np.random.default_rng(len(points))
    edges = np.full((len(points), rules.edges), -1)
    edges[:, : rules.edges // 4] = random.integers(0, len(points), (len(points), rules.edges // 4))
    pruned = np.zeros(len(points), dtype=bool)
    for some in np.array_split(random.permutation(len(points)), max(1, len(points) // 256)):
        near, _ = beam_search(points, edges, start, points[some], rules.build_beam)
        for part in np.array_split(np.arange(len(some)), max(1, len(some) // 64)):
            owners = some[part]
            edges[owners] = robust_prune(points, owners, np.concatenate([near[part], edges[owners]], axis=1), rules.edges, rules.relaxation)
        pruned[some] = True
        _add_back_edges(points, edges, pruned, some, rules)
    return edges, start


def _add_back_edges(points: np.ndarray, edges: np.ndarray, pruned: np.ndarray, some: np.ndarray, rules: GraphRules) -> None:
    """Let the new neighbours point back, pruning the edges of each that gains any."""
    target = edges[some].ravel()
    source = np.repeat(some, edges.shape[1])[target >= 0]
    target = target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    owners, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    gained = np.full((len(owners), int(counts.max()) if len(owners) else 0), -1)
    gained[np.repeat(np.arange(len(owners)), counts), place] = source
    by_count = np.argsort(counts, kind="stable")  # so that a part is hardly wider than its rows need
    for before in (False, True):
        rows = by_count[pruned[owners[by_count]] == before]
        for part in np.array_split(rows, max(1, len(rows) // 64)):
            width = int(counts[part].max()) if len(part) else 0
            candidates = np.concatenate([edges[owners[part]], gained[part, :width]], axis=1)
            edges[owners[part]] = robust_prune(points, owners[part], candidates, rules.edges, rules.relaxation, rules.edges if before else 0)
    pruned[owners] = True


def _builder(rules: GraphRules):
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        points, place = np.unique(_level(_matrix(table, "v")), axis=0, return_inverse=True)
        edges, start = build_graph(points, rules)
        edges[start, -1] = start  # marks where searches start
        edges = edges[place]
        lists = pa.ListArray.from_arrays(np.arange(0, edges.size + 1, edges.shape[1], dtype=np.int32), pa.array(edges.ravel().astype(np.int32)))
        return pa.table({"shard": table["shard"], "id": table["id"], "place": place.astype(np.int32), "v": table["v"], "edges": lists})

    return build


def _best_vectors(v: np.ndarray, ids: np.ndarray, ends: np.ndarray, near: np.ndarray, asked: np.ndarray, asked_ids: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best vectors of each query among all those of the points ``near`` it (-1: none).

    ``ends`` has the border before and after each point's vectors in ``v``."""
    query, column = np.nonzero(near >= 0)
    point = near[query, column]
    counts = ends[point + 1] - ends[point]
    query = np.repeat(query, counts)
    row = np.arange(len(query)) + np.repeat(ends[point] - np.cumsum(counts) + counts, counts)
    other = ids[row] != asked_ids[query]
    query, row = query[other], row[other]
    score = np.empty(len(row))
    for at in range(0, len(row), 1 << 16):
        some = slice(at, at + (1 << 16))
        score[some] = np.einsum("pd,pd->p", v[row[some]], asked[query[some]])
    order = np.lexsort((ids[row], -score, query))
    order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]  # ``query`` grows, so sorting leaves it as it is
    return pa.table({"query_id": asked_ids[query[order]], "vec_id": ids[row[order]], "score": score[order]})


def _searcher(k: int, rules: GraphRules):
    def search(graph: pa.Table, queries: pa.Table) -> pa.Table:
        found = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        if graph.num_rows and queries.num_rows:
            graph = graph.sort_by("place")
            v, ids = _matrix(graph, "v"), graph["id"].to_numpy()
            ends = np.searchsorted(graph["place"].to_numpy(), np.arange(graph["place"][-1].as_py() + 2))
            points, edges = _level(v)[ends[:-1]], _matrix(graph, "edges")[ends[:-1]]
            start = int(np.flatnonzero(edges[:, -1] == np.arange(len(edges)))[0])
            asked, asked_ids = _matrix(queries, "v"), queries["id"].to_numpy()
            lengths = np.linalg.norm(points[0].astype(np.float64)) / np.linalg.norm(asked, axis=1)
            level = np.concatenate([asked * lengths[:, None], np.zeros((len(asked), 1))], axis=1).astype(np.float32)
            for at in range(0, len(asked), 512):
                some = slice(at, at + 512)
                near, distance = beam_search(points, edges, start, level[some], max(rules.search_beam, k + 1))
                found.append(_best_vectors(v, ids, ends, np.where(np.isfinite(distance), near, -1), asked[some], asked_ids[some], k))
        return pa.concat_tables(found)

    return search


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index = cut_lineage(build_index(vectors))
    return search_index(index, index.where("id % 20 = 0").select("id", "v"))
