"""Reports built on the community score and on the community tables directly.

Score-derived: distribution and top ten per level, engagement per follower
band, as-written versus corrected scores, capped users and NULL scores.
Activity: daily, weekly and monthly post rollups, top liked posts, honor
rates, label counts, hashtag activity, reply edges and daily reactors.
Level history: current level per user, band changes and duplicate level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import band_points, day_in, month_start, week_start
from ..operators import global_top_k, latest_row_per_key, top_k_per_group
from ..operators.numbering import sorted_numbers
from ..rules import (
    COMMUNITY_AS_WRITTEN,
    COMMUNITY_CORRECTED,
    LEVEL_SNAPSHOTS,
    CommunityRules,
    SnapshotPair,
)
from ..sources import Warehouse, cut_lineage, snapshot
from .community import (
    RECEIVED,
    live_posts,
    load_tables,
    paired_scores,
    raw_user_features,
    unsorted_community_score,
    user_feature_table,
)


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Posts rows with exact copies removed.

    The long ``content`` text takes part in the comparison through its SHA-256
    digest, so the deduplicating shuffle carries 32 bytes instead of the text."""
    keyed = posts.withColumn("content", F.sha2(F.col("content"), 256))
    return keyed.dropDuplicates()


# ------------------------------------------------------------------ score-derived


def level_reassignment(scores: DataFrame) -> DataFrame:
    """New levels that follow the score while each level keeps its number of users.

    Users in order of score and their present levels in order meet by place, so the
    lowest score gets the lowest level.  A user with several rows counts by the highest
    score and level; users without a level are left out."""
    users = scores.where(F.col("level").isNotNull()).groupBy("user_id").agg(F.max("score").alias("score"), F.max("level").alias("old_level"))
    users = cut_lineage(users)
    by_score = sorted_numbers(users, [F.asc("score"), F.asc("user_id")], "place")
    by_level = sorted_numbers(users.select("user_id", "old_level"), [F.asc("old_level"), F.asc("user_id")], "place")
    placed = by_score.join(by_level.select("place", F.col("old_level").alias("new_level")), "place")
    total = users.agg(F.count(F.lit(1))).scalar()
    return placed.select("user_id", "score", (total - F.col("place") + 1).alias("rank"), "old_level", "new_level")


def score_by_level(scores: DataFrame) -> DataFrame:
    """Score distribution per level.  The mean sums scores exactly as decimals and
    divides once, so it does not depend on how rows are partitioned."""
    exact_sum = F.sum(F.col("score").cast("decimal(38,18)")).cast("double")
    return scores.groupBy("level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("score").alias("scored"),
        (exact_sum / F.count("score")).alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def top_scores_per_level(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best non-NULL scores of each level, ranked by score, user and followers."""
    order = [F.desc("score"), F.asc("user_id"), F.desc_nulls_last("followers")]
    top = top_k_per_group(scores.where(F.col("score").isNotNull()), ["level"], order, k, F.col("user_id"))
    return top.select("level", "rank", "user_id", "score")


def engagement_by_follower_band(features: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Users, engagement sent and received, and inactive users per follower band."""
    return features.groupBy("follower_points").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("likes_received").alias("likes_received"),
        F.sum("comments_sent").alias("comments_sent"),
        F.sum("likes_sent").alias("likes_sent"),
        F.sum("bookmarks_made").alias("bookmarks_made"),
        F.count_if(F.col("inactivity_penalty") == rules.model.inactivity_points).alias("inactive"),
    )


def score_delta(written: DataFrame, corrected: DataFrame) -> DataFrame:
    """As-written and corrected score of each (user, followers) pair and their difference.

    A score depends only on the user and the follower count, so each side is
    first reduced to one row per pair with its multiplicity; the join is then
    one-to-one and the multiplicity is restored afterwards."""
    key = ["user_id", "followers"]
    w = written.groupBy(*key).agg(F.max("score").alias("score_written"), F.count(F.lit(1)).alias("_n"))
    c = corrected.groupBy(*key).agg(F.max("score").alias("score_corrected"))
    joined = w.join(c, (w.user_id == c.user_id) & w.followers.eqNullSafe(c.followers), "left").select(
        w.user_id, w.followers, "score_written", "score_corrected", "_n"
    )
    return joined.select(
        "user_id",
        "followers",
        "score_written",
        "score_corrected",
        (F.col("score_corrected") - F.col("score_written")).alias("delta"),
        F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_copy"),
    ).drop("_copy")


def capped_users(raw_features: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Feature rows where a cap binds, with the uncapped values."""
    likes = F.coalesce(F.col("likes_sent"), F.lit(0).cast("long"))
    caps = rules.caps
    return raw_features.where(
        (F.col("year_posts") > caps.year_posts)
        | (F.col("campaign_posts") > caps.campaign_posts)
        | (likes > caps.likes_sent)
    ).select(
        "user_id",
        "followers",
        F.col("year_posts").alias("year_posts_raw"),
        F.col("campaign_posts").alias("campaign_posts_raw"),
        likes.alias("likes_sent_raw"),
    )


def null_score_users(scores: DataFrame) -> DataFrame:
    """Rows with a NULL score and the names of the NULL received sums behind it."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in RECEIVED])
    return scores.where(F.col("score").isNull()).select(
        "user_id", "followers", F.filter(names, lambda x: x.isNotNull()).alias("null_columns")
    )


# ------------------------------------------------------------------ activity rollups


def daily_engagement_received(posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Per post day: distinct live posts and the counters of distinct live rows."""
    rows = distinct_posts(live_posts(posts, rules)).where(F.col("post_date").isNotNull())
    return rows.groupBy(F.col("post_date").alias("day")).agg(
        F.count_distinct("post_id").alias("posts"),
        F.sum("likes").alias("likes"),
        F.sum("comments").alias("comments"),
        F.sum("favorites").alias("favorites"),
        F.sum(F.col("internal_shares") + F.col("external_shares")).alias("shares"),
    )


def weekly_active_authors(posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Per Monday-to-Sunday week: authors with a counted live post, and those posts.
    Copies of a row cannot change a distinct count, so no deduplication is needed."""
    rows = live_posts(posts, rules).where(
        (F.col("unmark") == rules.counted_unmark) & F.col("post_date").isNotNull()
    )
    return rows.groupBy(week_start(F.col("post_date")).alias("week_start")).agg(
        F.count_distinct("author_id").alias("authors"), F.count_distinct("post_id").alias("posts")
    )


def author_monthly_posts(posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Counted live posts and campaign posts per author and month, copies included."""
    rows = live_posts(posts, rules).where(
        (F.col("unmark") == rules.counted_unmark) & F.col("post_date").isNotNull()
    )
    return rows.groupBy("author_id", month_start(F.col("post_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("hashtag_type") == rules.campaign_hashtag).alias("campaign_posts"),
    )


def top_posts_by_likes(posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN, k: int = 100) -> DataFrame:
    """The ``k`` most liked distinct live posts dated in the year, with their rank."""
    rows = live_posts(posts, rules).where(
        day_in(F.col("post_date"), rules.year.start, rules.year.end) & F.col("likes").isNotNull()
    )
    order = [F.desc("likes"), F.asc("post_id"), F.asc("author_id")]
    top = global_top_k(distinct_posts(rows), order, k)
    return top.select("rank", "post_id", "author_id", "post_date", "likes")


def honor_rate_by_month(
    posts: DataFrame, post_honors: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN
) -> DataFrame:
    """Per posting month: live posts and the shares that were hot or featured."""
    months = (
        live_posts(posts, rules)
        .where(F.col("post_date").isNotNull())
        .select(month_start(F.col("post_date")).alias("month"), "post_id")
        .distinct()
    )
    honors = snapshot(post_honors, rules.activity_snapshot).groupBy("post_id").agg(
        F.max(F.col("kind") == "hot").alias("_hot"), F.max(F.col("kind") == "featured").alias("_featured")
    )
    rows = months.join(honors, "post_id", "left")
    counts = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("_hot")).alias("hot_posts"),
        F.count_if(F.col("_featured")).alias("featured_posts"),
    )
    return counts.select(
        "month",
        "posts",
        "hot_posts",
        "featured_posts",
        (F.col("hot_posts") / F.col("posts")).alias("hot_rate"),
        (F.col("featured_posts") / F.col("posts")).alias("featured_rate"),
    )


def label_monthly_counts(post_tags: DataFrame) -> DataFrame:
    """Tags and distinct tagged entities per label, entity type and month."""
    return post_tags.groupBy("label_id", "entity_type", month_start(F.to_date("tagged_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("tags"), F.count_distinct("entity_id").alias("entities")
    )


def hashtag_type_activity(posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Per hashtag type: the year's distinct live posts, their authors and likes."""
    rows = distinct_posts(
        live_posts(posts, rules).where(day_in(F.col("post_date"), rules.year.start, rules.year.end))
    )
    return rows.groupBy("hashtag_type").agg(
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("author_id").alias("authors"),
        F.sum("likes").alias("likes"),
    )


def reply_graph_edges(
    comments: DataFrame, posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN
) -> DataFrame:
    """Weighted commenter-to-author edges.  Comments are counted per (commenter,
    post) before the join, so a heavily commented post joins once per commenter."""
    per_post = (
        snapshot(comments, rules.activity_snapshot)
        .where(F.col("target_type") == rules.comment_target)
        .groupBy(F.col("author_id").alias("from_user"), F.col("target_id").alias("post_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    authors = posts.select("post_id", F.col("author_id").alias("to_user")).distinct()
    return per_post.join(authors, "post_id").groupBy("from_user", "to_user").agg(F.sum("_n").alias("comments"))


def daily_active_reactors(reactions: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Distinct reacting users and reaction rows per creation day and kind."""
    rows = snapshot(reactions, rules.activity_snapshot).where(F.col("created_ts").isNotNull())
    return rows.groupBy(F.to_date("created_ts").alias("day"), "kind").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows")
    )


def unknown_authors(
    posts: DataFrame, user_levels: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN
) -> DataFrame:
    """Authors of live posts with no level row.  Posts are aggregated per author
    before the anti-join, so a prolific account joins as one row."""
    known = snapshot(user_levels, rules.level_snapshot).select(F.col("user_id").alias("author_id"))
    per_author = live_posts(posts, rules).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("live_posts"), F.max("post_date").alias("last_post_date")
    )
    return per_author.join(known, "author_id", "left_anti")


def label_precision(posts: DataFrame, post_tags: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Per label on posts: distinct tagged posts, how many of them were removed
    (a row with the removed state) and that share, to judge which labels signal
    misconduct.  Posts are reduced to one flag per id before the join."""
    removed = posts.groupBy("post_id").agg(F.max(F.col("state") == rules.removed_state).alias("_removed"))
    tagged = post_tags.where(F.col("entity_type") == "entry").select(
        "label_id", F.col("entity_id").alias("post_id")
    ).distinct()
    rows = tagged.join(removed, "post_id")
    counts = rows.groupBy("label_id").agg(
        F.count(F.lit(1)).alias("tagged_posts"), F.count_if(F.col("_removed")).alias("removed_posts")
    )
    return counts.select(
        "label_id",
        "tagged_posts",
        "removed_posts",
        (F.col("removed_posts") / F.col("tagged_posts")).alias("removed_share"),
        F.coalesce(F.col("label_id").isin(*rules.bad_labels), F.lit(False)).alias("counted_as_misconduct"),
    )


# ------------------------------------------------------------------ level history


def member_level_current(user_levels: DataFrame) -> DataFrame:
    """Each user's row from the latest snapshot holding the user; among several rows
    there, the greatest followers, then level, then name (NULL lowest)."""
    latest = latest_row_per_key(
        user_levels, ["user_id"], ["snapshot_date", "followers", "level", "user_name"]
    )
    return latest.select("user_id", "user_name", "level", "followers", "snapshot_date")


def level_band_changes(
    user_levels: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN, pair: SnapshotPair = LEVEL_SNAPSHOTS
) -> DataFrame:
    """Users whose greatest band points differ between two level snapshots, or who are in only one."""
    def points(day):
        return (
            snapshot(user_levels, day)
            .groupBy("user_id")
            .agg(F.max(band_points(F.col("followers"), rules.bands)).alias("points"))
        )

    old = points(pair.old).withColumnRenamed("points", "old_points")
    new = points(pair.new).withColumnRenamed("points", "new_points")
    both = old.join(new, "user_id", "full_outer")
    return both.where(
        F.col("old_points").isNull() | F.col("new_points").isNull() | (F.col("old_points") != F.col("new_points"))
    ).select("user_id", "old_points", "new_points")


def duplicate_level_rows(user_levels: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Users with two or more rows in the level snapshot, and their distinct follower counts."""
    counts = snapshot(user_levels, rules.level_snapshot).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("followers").alias("distinct_followers")
    )
    return counts.where(F.col("rows") >= 2)


# ------------------------------------------------------------------ jobs over a warehouse folder


def run_level_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_reassignment(unsorted_community_score(load_tables(spark, data_dir), COMMUNITY_CORRECTED))


def run_score_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_by_level(unsorted_community_score(load_tables(spark, data_dir)))


def run_top_scores_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_scores_per_level(unsorted_community_score(load_tables(spark, data_dir)))


def run_engagement_by_follower_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_by_follower_band(user_feature_table(load_tables(spark, data_dir)))


def paired_score_delta(paired: DataFrame) -> DataFrame:
    """``score_delta`` from variant-tagged score rows of one shared plan."""
    is_written = F.col("variant") == "written"
    pairs = paired.groupBy("user_id", "followers").agg(
        F.max(F.when(is_written, F.col("score"))).alias("score_written"),
        F.max(F.when(~is_written, F.col("score"))).alias("score_corrected"),
        F.count_if(is_written).alias("_n"),
    )
    return pairs.select(
        "user_id",
        "followers",
        "score_written",
        "score_corrected",
        (F.col("score_corrected") - F.col("score_written")).alias("delta"),
        F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_copy"),
    ).drop("_copy")


def run_score_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = load_tables(spark, data_dir)
    paired = paired_scores(tables, COMMUNITY_AS_WRITTEN, COMMUNITY_CORRECTED)
    if paired is not None:
        return paired_score_delta(paired)
    return score_delta(
        unsorted_community_score(tables, COMMUNITY_AS_WRITTEN), unsorted_community_score(tables, COMMUNITY_CORRECTED)
    )


def run_capped_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return capped_users(raw_user_features(load_tables(spark, data_dir)))


def run_null_score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_score_users(unsorted_community_score(load_tables(spark, data_dir)))


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("posts")


def run_daily_engagement_received(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_engagement_received(_posts(spark, data_dir))


def run_weekly_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_active_authors(_posts(spark, data_dir))


def run_author_monthly_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_monthly_posts(_posts(spark, data_dir))


def run_top_posts_by_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_posts_by_likes(_posts(spark, data_dir))


def run_honor_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return honor_rate_by_month(wh.table("posts"), wh.table("post_honors"))


def run_label_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_monthly_counts(Warehouse(spark, data_dir).table("post_tags"))


def run_hashtag_type_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_type_activity(_posts(spark, data_dir))


def run_reply_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return reply_graph_edges(wh.table("comments"), wh.table("posts"))


def run_daily_active_reactors(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_reactors(Warehouse(spark, data_dir).table("reactions"))


def run_unknown_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return unknown_authors(wh.table("posts"), wh.table("user_levels"))


def run_label_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return label_precision(wh.table("posts"), wh.table("post_tags"))


def run_member_level_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_level_current(Warehouse(spark, data_dir).table("user_levels"))


def run_level_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_band_changes(Warehouse(spark, data_dir).table("user_levels"))


def run_duplicate_level_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_level_rows(Warehouse(spark, data_dir).table("user_levels"))
