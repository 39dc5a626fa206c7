"""Weekly community score history.

For each of the ``weeks`` week-ends ``E`` before and including the scoring
week's end, the corrected score with the year ``E-364..E`` and the week
``E-6..E`` (whole days, NULL counters as zero), over the same population and
level rows as the score.  Its last week equals ``community_score_corrected``.

Every source is first reduced to one row per (user, day) in a single
union-and-aggregate, then to one row per (user, week bucket).  A 365-day year
is 52 whole week buckets plus the week-end day of the bucket before them, so
each week-end's year sums are a window over the user's buckets plus that one
edge day.  A user holds at most two rows per week of the covered span, so the
per-user window is bounded by the calendar, not by the data volume.  Users get
one row per week from a generated sequence, so weeks without activity still
carry the inactivity penalty; no cross join is used.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import hex_prefix_seconds, seconds_to_time, zero_fill
from ..functions.timecodes import ms_to_seconds
from ..operators.measures import MeasureSource, aggregate_sources
from ..rules import COMMUNITY_CORRECTED, CommunityRules, DateWindow
from ..sources import snapshot
from .community import finish_features, follower_band, live_posts, load_tables, score_components

YEAR_DAYS = 365
DAILY = ["week_posts", "year_posts", "campaign_posts", "shares_received", "likes_received", "comments_received",
         "bookmarks_received", "comments_sent", "bookmarks_made", "likes_sent", "hot", "featured",
         "verifications", "bad_labels"]


def _daily_sources(tables: dict[str, DataFrame], rules: CommunityRules) -> list[MeasureSource]:
    """(user_id, day, private columns) per source, with the per-day aggregates."""
    posts = live_posts(tables["posts"], rules).where(F.col("post_date").isNotNull())
    counted = F.col("unmark") == rules.counted_unmark
    post_rows = posts.select(
        F.col("author_id").alias("user_id"),
        F.col("post_date").alias("day"),
        F.lit(1).alias("_post"),
        counted.alias("_counted"),
        (counted & (F.col("hashtag_type") == rules.campaign_hashtag)).alias("_campaign"),
        (zero_fill(F.col("internal_shares")) + zero_fill(F.col("external_shares"))).alias("_shares"),
        zero_fill(F.col("likes")).alias("_likes"),
        zero_fill(F.col("comments")).alias("_comments"),
        zero_fill(F.col("favorites")).alias("_favorites"),
    )
    comment_rows = (
        snapshot(tables["comments"], rules.activity_snapshot)
        .where(F.col("target_type") == rules.comment_target)
        .select(
            F.col("author_id").alias("user_id"),
            F.to_date(seconds_to_time(hex_prefix_seconds(F.col("comment_id")))).alias("day"),
            F.lit(1).alias("_comment"),
        )
    )
    reactions = snapshot(tables["reactions"], rules.activity_snapshot).where(F.col("created_ts").isNotNull())
    bookmark_rows = reactions.where(
        (F.col("kind") == "bookmark") & (F.col("target_type") == rules.bookmark_target)
    ).select("user_id", F.to_date("created_ts").alias("day"), F.lit(1).alias("_bookmark"))
    like_rows = reactions.where(
        (F.col("kind") == "like") & (F.col("target_type") == rules.like_target)
    ).select("user_id", F.to_date("created_ts").alias("day"), F.col("like_count").alias("_like_count"))
    honors = snapshot(tables["post_honors"], rules.activity_snapshot)
    hot_rows = honors.where((F.col("kind") == "hot") & (F.col("state") >= 0)).select(
        "user_id", F.col("honor_date").alias("day"), F.lit(1).alias("_hot")
    )
    featured_rows = honors.where(F.col("kind") == "featured").select(
        "user_id", F.to_date("honor_ts").alias("day"), F.lit(1).alias("_featured")
    )
    verification_rows = (
        snapshot(tables["verifications"], rules.activity_snapshot)
        .where(
            (F.col("state") == rules.verified_state)
            & (F.col("subtype_id") != rules.excluded_verification_subtype)
            & F.col("passed_ms").isNotNull()
        )
        .select(
            "user_id",
            F.to_date(seconds_to_time(ms_to_seconds(F.col("passed_ms")))).alias("day"),
            F.col("verification_id").alias("_verification"),
        )
    )
    tags = (
        tables["post_tags"].where(F.col("label_id").isin(*rules.bad_labels))
        .groupBy(F.col("entity_id").alias("post_id"))
        .agg(F.count(F.lit(1)).alias("_tags"))
    )
    tagged_posts = (
        tables["posts"].where(F.col("post_date").isNotNull())
        .groupBy("post_id", "author_id", "post_date")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .join(tags, "post_id")
        .select(F.col("author_id").alias("user_id"), F.col("post_date").alias("day"),
                (F.col("_copies") * F.col("_tags")).alias("_bad"))
    )
    return [
        MeasureSource(post_rows, (
            F.count_if("_counted").alias("d_posts"),
            F.count_if("_campaign").alias("d_campaign"),
            F.sum("_shares").alias("d_shares"),
            F.sum("_likes").alias("d_likes"),
            F.sum("_comments").alias("d_comments"),
            F.sum("_favorites").alias("d_favorites"),
        )),
        MeasureSource(comment_rows.where(F.col("day").isNotNull()), (F.count("_comment").alias("d_comments_sent"),)),
        MeasureSource(bookmark_rows, (F.count("_bookmark").alias("d_bookmarks_made"),)),
        MeasureSource(like_rows, (F.sum("_like_count").alias("d_likes_sent"),)),
        MeasureSource(hot_rows.where(F.col("day").isNotNull()), (F.count("_hot").alias("d_hot"),)),
        MeasureSource(featured_rows.where(F.col("day").isNotNull()), (F.count("_featured").alias("d_featured"),)),
        MeasureSource(verification_rows, (F.count("_verification").alias("d_verifications"),)),
        MeasureSource(tagged_posts, (F.sum("_bad").alias("d_bad_labels"),)),
    ]


def community_score_history(
    tables: dict[str, DataFrame], rules: CommunityRules = COMMUNITY_CORRECTED, weeks: int = 52
) -> DataFrame:
    """(user_id, user_name, level, followers, week_end, score, week_posts, year_posts)
    for each scored user and each of the ``weeks`` week-ends ending at the
    scoring week's end."""
    last = rules.week.end
    weeks_per_year = YEAR_DAYS // 7  # 52 whole weeks; the 365th day is the edge day
    first_end = last - dt.timedelta(days=7 * (weeks - 1))
    earliest = first_end - dt.timedelta(days=YEAR_DAYS - 1)
    daily = aggregate_sources(["user_id", "day"], _daily_sources(tables, rules)).where(
        F.col("day").between(F.lit(earliest), F.lit(last))
    )
    # Week bucket b holds the days 7b..7b+6 before the last week-end, i.e. the week
    # ending E_b.  The year ending E_k is buckets k..k+51 plus one more day: the
    # week-end day of bucket k+52.
    back = F.datediff(F.lit(last), F.col("day"))
    bucket = F.floor(back / 7).cast("int")
    measures = [c for c in daily.columns if c.startswith("d_")]
    bucket_rows = daily.select(
        "user_id",
        bucket.alias("b"),
        *[F.col(c).alias(f"t_{c}") for c in measures],
        *[F.when(back == bucket * 7, F.col(c)).alias(f"e_{c}") for c in measures],
    )
    population = (
        follower_band(tables["user_levels"], rules).select("user_id")
        .join(live_posts(tables["posts"], rules).select(F.col("author_id").alias("user_id")), "user_id", "left_semi")
        .distinct()
    )
    spine_rows = population.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("b"),
                                   F.lit(1).alias("_spine"))
    # Weeks without activity join after the sums, so that no task sums up rows for every user and week.
    per_bucket = bucket_rows.groupBy("user_id", "b").agg(
        *[F.sum(f"{kind}_{c}").alias(f"{kind}_{c}") for kind in "te" for c in measures]
    ).unionByName(spine_rows, allowMissingColumns=True)
    ordered = Window.partitionBy("user_id").orderBy("b")
    year = ordered.rangeBetween(0, weeks_per_year - 1)
    edge = ordered.rangeBetween(weeks_per_year, weeks_per_year)

    def in_year(c: str):
        return F.coalesce(F.sum(f"t_{c}").over(year), F.lit(0)) + F.coalesce(F.sum(f"e_{c}").over(edge), F.lit(0))

    names = {"d_posts": "year_posts", "d_campaign": "campaign_posts", "d_shares": "shares_received",
             "d_likes": "likes_received", "d_comments": "comments_received", "d_favorites": "bookmarks_received",
             "d_comments_sent": "comments_sent", "d_bookmarks_made": "bookmarks_made", "d_likes_sent": "likes_sent",
             "d_hot": "hot", "d_featured": "featured", "d_verifications": "verifications",
             "d_bad_labels": "bad_labels"}
    weekly = per_bucket.select(
        "user_id",
        F.col("b").alias("k"),
        "_spine",
        F.coalesce(F.sum("t_d_posts").over(ordered.rangeBetween(0, 0)), F.lit(0)).alias("week_posts"),
        *[in_year(c).cast("long").alias(out) for c, out in names.items()],
    ).where(F.col("_spine") == 1)
    punishments = (
        snapshot(tables["reports"], rules.activity_snapshot)
        .where(F.col("decision") == rules.punish_decision)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("punishments"))
    )
    rows = follower_band(tables["user_levels"], rules).join(weekly.drop("_spine"), "user_id").join(
        punishments, "user_id", "left"
    )
    filled = rows.select(
        "user_id", "user_name", "level", "followers", "follower_points", "k",
        F.col("week_posts").cast("long").alias("week_posts"),
        *[F.col(c) for c in DAILY if c != "week_posts"],
        F.coalesce(F.col("punishments"), F.lit(0).cast("long")).alias("punishments"),
    )
    scored = score_components(finish_features(filled, rules, keep=["k"]), rules)
    return scored.select(
        "user_id", "user_name", "level", "followers",
        F.date_sub(F.lit(last), F.col("k") * 7).alias("week_end"),
        "score", "week_posts", "year_posts",
    )


def history_rules_for(rules: CommunityRules, week_end: dt.date) -> CommunityRules:
    """The corrected rules moved to a week ending on ``week_end`` (used to check the history)."""
    return replace(
        rules,
        year=DateWindow(week_end - dt.timedelta(days=YEAR_DAYS - 1), week_end),
        week=DateWindow(week_end - dt.timedelta(days=6), week_end),
    )


def run_community_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return community_score_history(load_tables(spark, data_dir))
