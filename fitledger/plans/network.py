"""Graph reports: co-teaching teams of coaches and author influence by likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components, pagerank
from ..rules import COMMUNITY_AS_WRITTEN, SETTLEMENT_AS_WRITTEN, CommunityRules, SettlementRules
from ..sources import Warehouse, snapshot


def coteaching_components(assignments: DataFrame, rules: SettlementRules = SETTLEMENT_AS_WRITTEN) -> DataFrame:
    """Coaches of the assignment snapshot grouped into teams: linked when they share a
    session, transitively; a coach without partners forms a team alone."""
    rows = snapshot(assignments, rules.snapshot).select("coach_id", "session_id")
    return connected_components(rows, "coach_id", "session_id")


def like_edges(reactions: DataFrame, posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Liker-to-author edges weighted by matched like rows, self edges dropped.
    Likes are counted per (liker, post) before the join to the post authors."""
    likes = (
        snapshot(reactions, rules.activity_snapshot)
        .where((F.col("kind") == "like") & (F.col("target_type") == rules.like_target))
        .groupBy("user_id", F.col("target_id").alias("post_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    authors = posts.select("post_id", "author_id").distinct()
    edges = likes.join(authors, "post_id").where(F.col("user_id") != F.col("author_id"))
    return edges.groupBy(F.col("user_id").alias("src"), F.col("author_id").alias("dst")).agg(
        F.sum("_n").alias("weight")
    )


def author_influence_rank(reactions: DataFrame, posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN):
    """PageRank of every user of the like graph."""
    ranks = pagerank(like_edges(reactions, posts, rules))
    return ranks.select(F.col("node").alias("user_id"), "rank")


def run_coteaching_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return coteaching_components(Warehouse(spark, data_dir).table("assignments"))


def run_author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return author_influence_rank(wh.table("reactions"), wh.table("posts"))
