"""Iterative graph operators on DataFrames.

Both operators iterate joins and aggregations until a fixed point.  Every
iteration's result is checkpointed in the shared checkpoint folder, which keeps
the plan from growing with the iteration count and lets a retry after a lost
executor restart from the last iteration rather than from the sources.  Only
one scalar per iteration (the change since the previous one) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import cut_lineage


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Components of nodes linked through shared groups (e.g. coaches through sessions).

    ``memberships`` holds (node, group) rows; rows without a group link nothing.
    Each group links its nodes to its least node, so a group costs rows, not
    their square.  Returns (node, component_id, component_size) with component_id
    the least node of the component."""
    rows = memberships.select(node, group)
    least = rows.where(F.col(group).isNotNull()).groupBy(group).agg(F.min(node).alias("_least"))
    links = rows.join(least, group).select(F.col(node).alias("src"), F.col("_least").alias("dst"))
    nodes = rows.select(node).where(F.col(node).isNotNull()).distinct()
    labels = edge_components(links).withColumnRenamed("node", node)
    labelled = nodes.join(labels, node, "left").withColumn("component_id", F.coalesce("component_id", node))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return split_join(labelled, sizes, "component_id").select(node, "component_id", "component_size")


def split_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` where many rows of ``left`` may share one key and ``right`` has one row for each.

    The key is wrapped, so that both sides are shuffled for this join even if one
    is already partitioned by it; adaptive execution can then split a hot key's
    partition among tasks, which it can't do with a side that isn't shuffled."""
    a = left.withColumn("_key", F.struct(F.col(key)))
    b = right.select(F.struct(F.col(key)).alias("_key"), *[c for c in right.columns if c != key])
    return a.join(b, "_key", how).drop("_key")


def edge_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected edge list: (node, component_id) for every node of an edge.

    component_id is the least node of the component.  Rows with a null end are
    ignored.  Each round lets every node follow its first neighbour (or stay) and
    contracts the edges accordingly; then the rounds' steps are followed
    backwards.  First means least in even rounds, which settles stars at once,
    and least by a random priority in odd ones, which removes a constant share of
    the nodes however they are linked.  A hub's edges are reduced before the
    shuffle and its partition can be split in the joins."""
    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    pairs = cut_lineage(pairs.where("u != v").distinct())
    steps: list[DataFrame] = []
    while not steps or not pairs.isEmpty():
        priority = F.struct(F.xxhash64(F.lit(len(steps)), "v") if len(steps) % 2 else F.lit(0), "v")
        ends = F.explode(F.array(*[F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a in "uv" for b in "uv"]))
        both = pairs.select(ends.alias("_end")).select("_end.u", "_end.v")
        step = cut_lineage(both.groupBy("u").agg(F.min(priority).alias("_first")).select("u", F.col("_first.v").alias("to")))
        steps.append(step)
        moved = split_join(pairs, step.withColumnRenamed("to", "a"), "u")
        moved = split_join(moved, step.select(F.col("u").alias("v"), F.col("to").alias("b")), "v")
        pairs = cut_lineage(moved.where("a != b").select(F.col("a").alias("u"), F.col("b").alias("v")).distinct())
    labels = steps.pop()
    for step in reversed(steps):
        later = labels.withColumnRenamed("to", "root").withColumnRenamed("u", "to")
        labels = split_join(step, later, "to", "left").select("u", F.coalesce("root", "to").alias("to"))
    least = labels.groupBy("to").agg(F.min("u").alias("component_id"))
    return split_join(labels, least, "to").select(F.col("u").alias("node"), "component_id")


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int = 300,
) -> DataFrame:
    """Stationary weighted PageRank of every node of ``edges`` (rank sums to 1).

    Each node keeps ``(1 - damping) / N`` plus ``damping`` times the rank flowing
    in along its in-edges (source rank times edge weight over the source's total
    out-weight) and an equal share of the rank of nodes without out-edges.
    Iterates until the L1 change falls below ``tolerance``.  The edges stay
    partitioned by source over all iterations, and ranks are shuffled to them, never
    broadcast: that would pass all ranks through the driver each time."""
    e = edges.groupBy(src, dst).agg(F.sum(weight).alias("_w"))
    out_weight = e.groupBy(src).agg(F.sum("_w").alias("_out"))
    transitions = cut_lineage(
        e.join(out_weight, src).select(F.col(src).alias("_src"), F.col(dst).alias("_dst"), (F.col("_w") / F.col("_out")).alias("_p"))
    )
    nodes = e.select(F.col(src).alias("node")).union(e.select(F.col(dst).alias("node"))).distinct()
    nodes = nodes.join(out_weight.select(F.col(src).alias("node"), F.lit(False).alias("_dangling")), "node", "left")
    nodes = cut_lineage(nodes.select("node", F.coalesce("_dangling", F.lit(True)).alias("dangling")))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node"), F.lit(0.0).alias("rank"))
    ranks = cut_lineage(nodes.withColumn("rank", F.lit(1.0 / n)))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    tasks = transitions.sparkSession.sparkContext.defaultParallelism
    transitions = transitions.repartition(tasks, "_src").sortWithinPartitions("_src").persist()
    for _ in range(max_iterations):
        inflow = (
            transitions.join(ranks.select(F.col("node").alias("_src"), "rank").hint("merge"), "_src")
            .groupBy(F.col("_dst").alias("node"))
            .agg(F.sum(F.col("_p") * F.col("rank")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        updated = ranks.join(inflow.hint("merge"), "node", "left").select(
            "node", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        updated = cut_lineage(updated)
        change, dangling_mass = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))), F.sum(F.when(F.col("dangling"), F.col("rank")))
        ).first()
        dangling_mass = dangling_mass or 0.0
        ranks = updated.drop("_old")
        if change < tolerance:
            break
    else:
        transitions.unpersist()
        raise RuntimeError(f"ranks did not converge in {max_iterations} iterations")
    transitions.unpersist()
    return ranks.select("node", "rank")
