"""Community score: per-user features, five weighted components and a ranking.

Population: users with a level row in the level snapshot and a live post of any
date.  Features: post activity in the scoring week and year, engagement their
posts received, engagement the user sent (comments, bookmarks, likes), honors
(hot and featured posts), punishments, identity verifications and misconduct
labels on their posts.  The score adds a follower-band component, normalised
engagement, content and misconduct components, verification points and an
inactivity penalty.

All per-user measures come from one union-and-aggregate (``aggregate_sources``)
followed by one join to the level rows; see ``fitledger.operators.measures``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (
    band_points,
    cap,
    day_in,
    epoch_seconds,
    hex_prefix_seconds,
    id_time,
    ms_to_time,
    seconds_to_time,
    time_in,
    zero_fill,
    zero_fill_and_cap,
)
from ..functions.timecodes import ms_to_seconds
from ..operators.graph import split_join
from ..operators.measures import MeasureSource, aggregate_sources
from ..rules import COMMUNITY_AS_WRITTEN, COMMUNITY_CORRECTED, CommunityRules
from ..sources import Warehouse, snapshot

RECEIVED = ["shares_received", "likes_received", "comments_received", "bookmarks_received"]
ACTIVITY = ["week_posts", "year_posts", "campaign_posts", *RECEIVED]
SENT_AND_HONORS = ["comments_sent", "bookmarks_made", "likes_sent", "hot", "featured", "punishments",
                   "verifications", "bad_labels"]
FEATURE_COLUMNS = ["user_id", "user_name", "level", "followers", "follower_points", *ACTIVITY,
                   *SENT_AND_HONORS, "inactivity_penalty"]
COMPONENTS = ["score", "follower_score", "engagement_score", "penalty_score", "content_score", "verify_score"]
SCORE_COLUMNS = ["user_id", "user_name", "level", *COMPONENTS, "inactivity_penalty", "followers",
                 "follower_points", *ACTIVITY, *SENT_AND_HONORS]


def _sent_window_end(rules: CommunityRules):
    """Exclusive end of the window for sent engagement: the bare end date as written
    (losing the last day), the day after it when corrected."""
    return rules.year.end_exclusive if rules.sent_window_end_inclusive else rules.year.end


def live_posts(posts: DataFrame, rules: CommunityRules) -> DataFrame:
    """Posts whose state is known and not removed; ``<>`` also drops a NULL state."""
    return posts.where(F.col("state") != rules.removed_state)


# ------------------------------------------------------------------ measure sources


def post_activity_source(posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> MeasureSource:
    """Counted posts in the week and year, campaign posts and received engagement per author."""
    in_week = day_in(F.col("post_date"), rules.week.start, rules.week.end)
    in_year = day_in(F.col("post_date"), rules.year.start, rules.year.end)
    counted = F.col("unmark") == rules.counted_unmark

    def counter(c: str) -> Column:
        return zero_fill(F.col(c)) if rules.null_counters_as_zero else F.col(c)

    def received(value: Column) -> Column:
        # a row outside the year adds 0; a NULL term inside it is skipped by sum
        return F.when(in_year, value).otherwise(F.lit(0).cast("long"))

    rows = live_posts(posts, rules).select(
        F.col("author_id").alias("user_id"),
        F.lit(1).alias("_post"),
        (counted & in_week).alias("_week"),
        (counted & in_year).alias("_year"),
        (counted & in_year & (F.col("hashtag_type") == rules.campaign_hashtag)).alias("_campaign"),
        received(counter("internal_shares") + counter("external_shares")).alias("_shares"),
        received(counter("likes")).alias("_likes"),
        received(counter("comments")).alias("_comments"),
        received(counter("favorites")).alias("_favorites"),
    )
    return MeasureSource(
        rows,
        (
            F.count("_post").alias("live_posts"),
            F.count_if("_week").alias("week_posts"),
            F.count_if("_year").alias("year_posts"),
            F.count_if("_campaign").alias("campaign_posts"),
            F.sum("_shares").alias("shares_received"),
            F.sum("_likes").alias("likes_received"),
            F.sum("_comments").alias("comments_received"),
            F.sum("_favorites").alias("bookmarks_received"),
        ),
    )


def comments_sent_source(comments: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> MeasureSource:
    """Comments on posts in the year, timed by the creation time in the comment id."""
    seconds = hex_prefix_seconds(F.col("comment_id"))
    lo, hi = epoch_seconds(rules.year.start), epoch_seconds(_sent_window_end(rules))
    rows = snapshot(comments, rules.activity_snapshot).where(
        (F.col("target_type") == rules.comment_target) & (seconds >= lo) & (seconds < hi)
    )
    return MeasureSource(
        rows.select(F.col("author_id").alias("user_id"), F.lit(1).alias("_comment")),
        (F.count("_comment").alias("comments_sent"),),
    )


def _sent(kind: str, target: str, rules: CommunityRules) -> Column:
    """Reactions of one kind to posts, made in the year."""
    in_year = time_in(F.col("created_ts"), rules.year.start, _sent_window_end(rules))
    return (F.col("kind") == kind) & (F.col("target_type") == target) & in_year


def _bookmarked(rules: CommunityRules) -> Column:
    return _sent("bookmark", rules.bookmark_target, rules)


def _liked(rules: CommunityRules) -> Column:
    return _sent("like", rules.like_target, rules)


def bookmarks_made_source(reactions: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> MeasureSource:
    """Bookmarks of posts made in the year, per user."""
    rows = snapshot(reactions, rules.activity_snapshot).where(_bookmarked(rules))
    return MeasureSource(
        rows.select("user_id", F.lit(1).alias("_bookmark")), (F.count("_bookmark").alias("bookmarks_made"),)
    )


def likes_sent_source(reactions: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> MeasureSource:
    """Sum of bundled like counts per user; NULL when every count is NULL."""
    rows = snapshot(reactions, rules.activity_snapshot).where(_liked(rules))
    return MeasureSource(
        rows.select("user_id", F.col("like_count").alias("_like_count")),
        (F.sum("_like_count").alias("likes_sent"),),
    )


def reactions_sent_source(reactions: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> MeasureSource:
    """Bookmarks made and likes sent from one scan."""
    rows = snapshot(reactions, rules.activity_snapshot).where(_bookmarked(rules) | _liked(rules))
    values = rows.select(
        "user_id",
        F.when(_bookmarked(rules), F.lit(1)).alias("_bookmark"),
        F.when(_liked(rules), F.col("like_count")).alias("_like_count"),
    )
    return MeasureSource(values, (F.count("_bookmark").alias("bookmarks_made"), F.sum("_like_count").alias("likes_sent")))


def _hot(rules: CommunityRules) -> Column:
    return (F.col("kind") == "hot") & (F.col("state") >= 0) & day_in(F.col("honor_date"), rules.year.start, rules.year.end)


def _featured(rules: CommunityRules) -> Column:
    return (F.col("kind") == "featured") & time_in(F.col("honor_ts"), rules.year.start, _sent_window_end(rules))


def hot_post_source(post_honors: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> MeasureSource:
    """Hot posts with a non-negative state dated in the year, per author."""
    rows = snapshot(post_honors, rules.activity_snapshot).where(_hot(rules))
    return MeasureSource(rows.select("user_id", F.lit(1).alias("_hot")), (F.count("_hot").alias("hot"),))


def featured_post_source(post_honors: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> MeasureSource:
    """Featured posts timed in the year (last day as the rules say), per author."""
    rows = snapshot(post_honors, rules.activity_snapshot).where(_featured(rules))
    return MeasureSource(rows.select("user_id", F.lit(1).alias("_featured")), (F.count("_featured").alias("featured"),))


def honors_source(post_honors: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> MeasureSource:
    """Hot and featured posts from one scan."""
    rows = snapshot(post_honors, rules.activity_snapshot).where(_hot(rules) | _featured(rules))
    values = rows.select("user_id", F.when(_hot(rules), 1).alias("_hot"), F.when(_featured(rules), 1).alias("_featured"))
    return MeasureSource(values, (F.count("_hot").alias("hot"), F.count("_featured").alias("featured")))


def punishment_source(reports: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> MeasureSource:
    """Cases decided as punishment, over all time (punishments never expire)."""
    rows = snapshot(reports, rules.activity_snapshot).where(F.col("decision") == rules.punish_decision)
    return MeasureSource(
        rows.select("user_id", F.lit(1).alias("_punish")), (F.count("_punish").alias("punishments"),)
    )


def verification_in_year(rules: CommunityRules) -> Column:
    """Pass time in the scoring year.

    As written, the upper bound compares the pass time formatted as
    ``yyyy-mm-dd hh:mm:ss`` (minute where the month belongs, 12-hour clock)
    with the bare end date as text."""
    seconds = ms_to_seconds(F.col("passed_ms"))
    lower = seconds >= epoch_seconds(rules.year.start)
    if rules.verification_bound_as_written:
        text = F.date_format(seconds_to_time(seconds), "yyyy-mm-dd hh:mm:ss")
        upper = text <= F.lit(rules.year.end.isoformat())
    else:
        upper = seconds < epoch_seconds(rules.year.end_exclusive)
    return lower & upper


def verification_source(verifications: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> MeasureSource:
    """Passed verifications in the year, except the excluded subtype, per user."""
    rows = snapshot(verifications, rules.activity_snapshot).where(
        (F.col("state") == rules.verified_state)
        & (F.col("subtype_id") != rules.excluded_verification_subtype)
        & F.col("passed_ms").isNotNull()
        & verification_in_year(rules)
    )
    return MeasureSource(
        rows.select("user_id", F.col("verification_id").alias("_verification")),
        (F.count("_verification").alias("verifications"),),
    )


def bad_label_source(
    posts: DataFrame, post_tags: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN
) -> MeasureSource:
    """Misconduct labels on each author's posts of the year, whatever the post's state.

    Tags are first counted per entity, so each post row meets one row at most and is
    shuffled once; repeated post rows count their labels again."""
    tags = (
        post_tags.where(F.col("label_id").isin(*rules.bad_labels))
        .groupBy(F.col("entity_id").alias("post_id"))
        .agg(F.count(F.lit(1)).alias("_tags"))
    )
    year_posts = posts.where(day_in(F.col("post_date"), rules.year.start, rules.year.end)).select("post_id", "author_id")
    rows = split_join(year_posts, tags, "post_id", "left").select(
        F.col("author_id").alias("user_id"), F.lit(1).alias("_year_post"), zero_fill(F.col("_tags")).alias("_bad")
    )
    return MeasureSource(rows, (F.count("_year_post").alias("_year_post_rows"), F.sum("_bad").alias("bad_labels")))


def follower_band(user_levels: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Every level row of the level snapshot with its follower band points."""
    return snapshot(user_levels, rules.level_snapshot).select(
        "user_id", "user_name", "level", "followers", band_points(F.col("followers"), rules.bands).alias(
            "follower_points"
        )
    )


# ------------------------------------------------------------------ features and score


def _sources(tables: Mapping[str, DataFrame], rules: CommunityRules) -> list[MeasureSource]:
    return [
        post_activity_source(tables["posts"], rules),
        comments_sent_source(tables["comments"], rules),
        reactions_sent_source(tables["reactions"], rules),
        honors_source(tables["post_honors"], rules),
        punishment_source(tables["reports"], rules),
        verification_source(tables["verifications"], rules),
        bad_label_source(tables["posts"], tables["post_tags"], rules),
    ]


def raw_user_features(tables: Mapping[str, DataFrame], rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Level rows of users with a live post, with every measure before filling and capping."""
    measures = aggregate_sources("user_id", _sources(tables, rules)).where(F.col("live_posts") > 0)
    return follower_band(tables["user_levels"], rules).join(measures, "user_id")


def finish_features(
    raw: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN, keep: Sequence[str] = ()
) -> DataFrame:
    """Cap activity, zero-fill sent engagement and honors, zero-fill then cap likes
    sent, and add the inactivity penalty; received sums keep NULLs.  Columns in
    ``keep`` are carried along unchanged."""
    caps = rules.caps
    extra = list(keep)
    return raw.select(
        "user_id",
        "user_name",
        "level",
        "followers",
        "follower_points",
        "week_posts",
        cap(F.col("year_posts"), caps.year_posts).alias("year_posts"),
        cap(F.col("campaign_posts"), caps.campaign_posts).alias("campaign_posts"),
        *RECEIVED,
        zero_fill(F.col("comments_sent")).alias("comments_sent"),
        zero_fill(F.col("bookmarks_made")).alias("bookmarks_made"),
        zero_fill_and_cap(F.col("likes_sent"), caps.likes_sent).alias("likes_sent"),
        *[zero_fill(F.col(c)).alias(c) for c in ("hot", "featured", "punishments", "verifications", "bad_labels")],
        F.when(F.col("week_posts") == 0, F.lit(rules.model.inactivity_points)).otherwise(F.lit(0)).cast("int").alias(
            "inactivity_penalty"
        ),
        *extra,
    )


def user_feature_table(tables: Mapping[str, DataFrame], rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """The wide per-user feature table: activity capped, sent engagement and honors
    zero-filled, likes sent zero-filled then capped; received sums keep NULLs."""
    return finish_features(raw_user_features(tables, rules), rules)


def paired_scores(
    tables: Mapping[str, DataFrame],
    written: CommunityRules = COMMUNITY_AS_WRITTEN,
    corrected: CommunityRules = COMMUNITY_CORRECTED,
) -> DataFrame | None:
    """Score rows of two rule variants from one aggregation, tagged by ``variant``
    ('written' or 'corrected').

    Every measure source of both variants carries the variant tag and all of
    them are aggregated by (user, variant) in a single shuffle; the level rows are
    joined once.  Returns None when the variants differ in anything but their
    filters and band points (caps, weights or level snapshot), which this
    shared plan does not cover."""
    if (written.caps, written.model, written.level_snapshot) != (corrected.caps, corrected.model, corrected.level_snapshot):
        return None
    variants = {"written": written, "corrected": corrected}
    sources = []
    for name, rules in variants.items():
        for source in _sources(tables, rules):
            sources.append(MeasureSource(source.rows.withColumn("variant", F.lit(name)), source.aggregates))
    shared = [agg for source in _sources(tables, written) for agg in source.aggregates]
    measures = aggregate_sources(["user_id", "variant"], sources, shared).where(F.col("live_posts") > 0)
    levels = snapshot(tables["user_levels"], written.level_snapshot).select(
        "user_id", "user_name", "level", "followers",
        *[band_points(F.col("followers"), r.bands).alias(f"_points_{n}") for n, r in variants.items()],
    )
    joined = levels.join(measures, "user_id").withColumn(
        "follower_points",
        F.when(F.col("variant") == "written", F.col("_points_written")).otherwise(F.col("_points_corrected")),
    )
    return score_components(finish_features(joined, written, keep=["variant"]), written)


def score_numerators() -> dict[str, Column]:
    """The whole-number parts of the normalised components; the penalty's counts against the score."""
    c = F.col
    return {
        "engagement": c("shares_received") * 2 + c("likes_received") + c("comments_received") * 2
        + c("bookmarks_received") * 3 + c("comments_sent") + c("likes_sent") + c("bookmarks_made"),
        "content": c("hot") * 50 + c("featured") * 300 + c("year_posts") + c("campaign_posts") * 5,
        "penalty": c("bad_labels") * 10 + c("punishments") * 300,
    }


def score_components(features: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """The five weighted components and their sum with the inactivity penalty.

    Integer parts are summed exactly before one double division; a NULL
    feature makes its component and the score NULL; nothing is rounded."""
    m = rules.model
    c = F.col
    numerators = score_numerators()
    engagement, content, misconduct = numerators["engagement"], numerators["content"], -numerators["penalty"]
    scored = features.select(
        "*",
        (c("follower_points") * F.lit(m.follower_weight)).alias("follower_score"),
        (engagement / F.lit(float(m.engagement_divisor)) * F.lit(float(m.engagement_scale))).alias("engagement_score"),
        (misconduct / F.lit(float(m.penalty_divisor)) * F.lit(float(m.penalty_scale))).alias("penalty_score"),
        (content / F.lit(float(m.content_divisor)) * F.lit(float(m.content_scale))).alias("content_score"),
        (c("verifications") * m.verify_points * F.lit(m.verify_weight)).alias("verify_score"),
    )
    score = (
        c("follower_score") + c("engagement_score") + c("penalty_score") + c("content_score") + c("verify_score")
        + c("inactivity_penalty")
    )
    return scored.withColumn("score", score)


def score_order() -> list[Column]:
    """Best first, NULL scores last; ties by user, then followers (NULL last)."""
    return [F.desc_nulls_last("score"), F.asc("user_id"), F.desc_nulls_last("followers")]


def community_score(tables: Mapping[str, DataFrame], rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """The ranked community score, best first."""
    return score_components(user_feature_table(tables, rules), rules).select(*SCORE_COLUMNS).orderBy(*score_order())


def unsorted_community_score(tables: Mapping[str, DataFrame], rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """The score rows without the final global sort, for reports that regroup them."""
    return score_components(user_feature_table(tables, rules), rules).select(*SCORE_COLUMNS)


# ------------------------------------------------------------------ per-id time codes


def comment_times(comments: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Every comment of the activity snapshot with the creation time held in its id."""
    return snapshot(comments, rules.activity_snapshot).select(
        "comment_id", "author_id", "target_type", id_time(F.col("comment_id")).alias("created_ts")
    )


def verification_pass_times(verifications: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Every verification of the activity snapshot with its pass time in whole seconds."""
    return snapshot(verifications, rules.activity_snapshot).select(
        "verification_id", "user_id", "state", "subtype_id", ms_to_time(F.col("passed_ms")).alias("passed_at")
    )


# ------------------------------------------------------------------ jobs over a warehouse folder


def load_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    """The tables of a warehouse by name; each is opened and checked when it is first asked for."""
    return Warehouse(spark, data_dir)


def _single(source_of, key: str, out_key: str, columns: list[str]):
    def run(spark: SparkSession, data_dir: str, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
        source = source_of(load_tables(spark, data_dir), rules)
        return source.aggregate(key).withColumnRenamed(key, out_key).select(out_key, *columns)

    return run


run_post_activity = _single(
    lambda t, r: post_activity_source(t["posts"], r), "user_id", "author_id", ACTIVITY
)
run_comments_sent = _single(
    lambda t, r: comments_sent_source(t["comments"], r), "user_id", "author_id", ["comments_sent"]
)
run_bookmarks_made = _single(
    lambda t, r: bookmarks_made_source(t["reactions"], r), "user_id", "user_id", ["bookmarks_made"]
)
run_likes_sent = _single(lambda t, r: likes_sent_source(t["reactions"], r), "user_id", "user_id", ["likes_sent"])
run_hot_post_count = _single(lambda t, r: hot_post_source(t["post_honors"], r), "user_id", "user_id", ["hot"])
run_featured_post_count = _single(
    lambda t, r: featured_post_source(t["post_honors"], r), "user_id", "user_id", ["featured"]
)
run_punishment_count = _single(
    lambda t, r: punishment_source(t["reports"], r), "user_id", "user_id", ["punishments"]
)
run_verification_count = _single(
    lambda t, r: verification_source(t["verifications"], r), "user_id", "user_id", ["verifications"]
)
run_bad_label_count = _single(
    lambda t, r: bad_label_source(t["posts"], t["post_tags"], r), "user_id", "author_id", ["bad_labels"]
)


def run_verification_count_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_verification_count(spark, data_dir, COMMUNITY_CORRECTED)


def run_bad_label_count_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_bad_label_count(spark, data_dir, COMMUNITY_CORRECTED)


def run_follower_band(spark: SparkSession, data_dir: str, rules: CommunityRules = COMMUNITY_AS_WRITTEN):
    return follower_band(Warehouse(spark, data_dir).table("user_levels"), rules)


def run_comment_times(spark: SparkSession, data_dir: str, rules: CommunityRules = COMMUNITY_AS_WRITTEN):
    return comment_times(Warehouse(spark, data_dir).table("comments"), rules)


def run_verification_pass_times(spark: SparkSession, data_dir: str, rules: CommunityRules = COMMUNITY_AS_WRITTEN):
    return verification_pass_times(Warehouse(spark, data_dir).table("verifications"), rules)


def run_user_feature_table(spark: SparkSession, data_dir: str, rules: CommunityRules = COMMUNITY_AS_WRITTEN):
    return user_feature_table(load_tables(spark, data_dir), rules).select(*FEATURE_COLUMNS)


def run_community_score(spark: SparkSession, data_dir: str, rules: CommunityRules = COMMUNITY_AS_WRITTEN):
    return community_score(load_tables(spark, data_dir), rules)


def run_community_score_corrected(spark: SparkSession, data_dir: str):
    return community_score(load_tables(spark, data_dir), COMMUNITY_CORRECTED)
