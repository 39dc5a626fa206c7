"""Authors that users may like, learned from whom they engage with.

Likes, bookmarks and comments on an author's posts are implicit feedback: they say how
sure a preference is, not how strong.  Factorising the user-author matrix gives each
user and author a short vector, whose product is the predicted preference.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import split_join
from ..operators.numbering import dense_numbers
from ..rules import COMMUNITY_AS_WRITTEN, CommunityRules
from ..sources import Warehouse, cut_lineage, shared_scratch, snapshot


# Most users and authors that meet in one task, and how many of them are multiplied at once.
MOST_USERS, MOST_AUTHORS = 1 << 15, 1 << 18
USERS_AT_ONCE, AUTHORS_AT_ONCE = 1024, 2048


@dataclass(frozen=True)
class RecommendRules:
    """Authors for each user, length of the vectors, passes, and how fast engagement makes a preference sure."""

    authors: int = 10
    factors: int = 16
    passes: int = 8
    confidence: float = 4.0
    regularisation: float = 0.1
    seed: int = 7


def engaged_authors(reactions: DataFrame, comments: DataFrame, posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """(user_id, author_id, posts): how many posts of an author a user has liked, bookmarked or commented on.

    A post counts once however often it was reacted to, so automated accounts weigh no
    more than a post each.  Engagement with one's own posts is left out."""
    kinds = ((F.col("kind") == "like") & (F.col("target_type") == rules.like_target)) | ((F.col("kind") == "bookmark") & (F.col("target_type") == rules.bookmark_target))
    reacted = snapshot(reactions, rules.activity_snapshot).where(kinds).select("user_id", "target_id")
    commented = snapshot(comments, rules.activity_snapshot).where(F.col("target_type") == rules.comment_target)
    touched = reacted.unionByName(commented.select(F.col("author_id").alias("user_id"), "target_id")).distinct()
    authors = posts.select(F.col("post_id").alias("target_id"), "author_id").distinct()
    pairs = split_join(touched, authors, "target_id").where("user_id != author_id")
    return pairs.groupBy("user_id", "author_id").agg(F.count(F.lit(1)).alias("posts"))


def author_recommendations(engaged: DataFrame, rules: RecommendRules = RecommendRules()) -> DataFrame:
    """(user_id, rank, author_id, preference): the authors each user would most likely engage with next.

    ``engaged`` has a row for each user and author known to each other; these are never
    recommended, nor are users to themselves.  Users and authors without engagement get
    nothing."""
    shared_scratch(engaged.sparkSession)  # the factorisation cuts its lineage there
    users = dense_numbers(engaged, "user_id", "user")
    authors = dense_numbers(engaged, "author_id", "author")
    known = cut_lineage(split_join(split_join(engaged, users, "user_id"), authors, "author_id").select("user_id", "author_id", F.col("user").cast("int"), F.col("author").cast("int"), F.log1p("posts").alias("weight")))
    if known.isEmpty():
        return known.selectExpr("user_id", "0 AS rank", "author_id", "cast(0 AS float) AS preference")
    model = ALS(
        userCol="user", itemCol="author", ratingCol="weight", implicitPrefs=True, rank=rules.factors, maxIter=rules.passes,
        alpha=rules.confidence, regParam=rules.regularisation, seed=rules.seed,
    ).fit(known)
    users, authors = (cut_lineage(known.select(f"{who}_id", who).distinct()) for who in ("user", "author"))
    own = users.join(authors, F.col("user_id") == F.col("author_id")).select("user", "author")
    out = cut_lineage(known.select("user", "author").unionByName(own).distinct())
    best = cut_lineage(_unknown_best(model, out, rules.authors))
    named = split_join(split_join(best, users, "user"), authors, "author")
    return named.select("user_id", "rank", "author_id", "preference")


def _unknown_best(model: ALSModel, known: DataFrame, wanted: int) -> DataFrame:
    """(user, author, preference, rank): the ``wanted`` authors of greatest preference whom each user doesn't know.

    Blocks of users meet shards of authors, each pair in a task of its own, and the
    best of all shards are ranked."""
    tasks = known.sparkSession.sparkContext.defaultParallelism
    users, authors = model.userFactors.count(), model.itemFactors.count()
    blocks = max(-(-users // MOST_USERS), min(3 * tasks, -(-users // 256)))
    shards = -(-authors // MOST_AUTHORS)
    shard, cell = (F.col("author") % shards).alias("shard"), (F.col("block") * shards + F.col("shard")).alias("cell")
    seen = known.groupBy("user", shard).agg(F.collect_list("author").alias("known"))
    asked = model.userFactors.select(F.col("id").alias("user"), "features", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    asked = asked.join(seen, ["user", "shard"], "left").withColumn("block", F.col("user") % blocks).select(cell, "user", "features", "known")
    offered = model.itemFactors.select(F.col("id").alias("author"), "features", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    offered = offered.select("*", shard).select(cell, "author", "features")
    asked, offered = (rows.repartition(blocks * shards, "cell").groupBy("cell") for rows in (asked, offered))
    found = asked.cogroup(offered).applyInArrow(lambda some, all_of_shard: best_products(some, all_of_shard, wanted), "user int, author int, preference float")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("preference"), "author"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted)


def best_products(users: pa.Table, authors: pa.Table, wanted: int) -> pa.Table:
    """The ``wanted`` authors with the greatest product for each user, without those in the user's ``known`` list.

    Authors are tried from the longest vector to the shortest.  No product exceeds the
    product of both lengths, so a user is done once that is below the worst one kept."""
    ids, vectors = authors["author"].to_numpy(), _matrix(authors)
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    by_id = np.argsort(ids)
    found = []
    for first in range(0, len(users) if len(ids) else 0, USERS_AT_ONCE):
        some = users.slice(first, USERS_AT_ONCE)
        tastes, lists = _matrix(some), some["known"].combine_chunks()
        knower = pc.list_parent_indices(lists).to_numpy()
        place = by_id[np.searchsorted(ids, lists.flatten().to_numpy(), sorter=by_id)]
        reach = np.linalg.norm(tastes, axis=1) * 1.0001  # more than rounding can add
        best = np.full((len(some), wanted), -np.inf, dtype=np.float32)
        who = np.zeros((len(some), wanted), dtype=np.int64)
        for start in range(0, len(ids), AUTHORS_AT_ONCE):
            rows = np.flatnonzero(reach * lengths[start] >= best.min(axis=1))
            if not len(rows):
                break
            products = tastes[rows] @ vectors[start : start + AUTHORS_AT_ONCE].T
            row_of = np.full(len(some), -1)
            row_of[rows] = np.arange(len(rows))
            here = (place >= start) & (place < start + AUTHORS_AT_ONCE) & (row_of[knower] >= 0)
            products[row_of[knower[here]], place[here] - start] = -np.inf
            better = np.flatnonzero(products.max(axis=1) > best[rows].min(axis=1))
            changed = rows[better]
            both = np.hstack([best[changed], products[better]])
            top = np.argpartition(-both, wanted - 1, axis=1)[:, :wanted]
            kept = np.take_along_axis(who[changed], np.minimum(top, wanted - 1), axis=1)
            who[changed] = np.where(top < wanted, kept, start + top - wanted)
            best[changed] = np.take_along_axis(both, top, axis=1)
        row, column = np.nonzero(best > -np.inf)
        found.append((some["user"].to_numpy()[row], ids[who[row, column]], best[row, column]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.float32()), strict=True)], names=["user", "author", "preference"])


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["features"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, 1), dtype=np.float32)


def run_author_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return author_recommendations(engaged_authors(wh.table("reactions"), wh.table("comments"), wh.table("posts")))
