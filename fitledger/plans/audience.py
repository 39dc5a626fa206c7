"""Who the community reaches and keeps: active users, author cohorts, traded likes and the counters behind the score."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import day_in, id_time, month_start, zero_fill
from ..operators.graph import split_join
from ..operators.measures import MeasureSource, aggregate_sources
from ..rules import COMMUNITY_AS_WRITTEN, AudienceRules, CommunityRules, SketchAccuracy
from ..sources import Warehouse, cut_lineage, snapshot
from .community import live_posts

REACH_DAYS = 28


def post_likes(reactions: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Who likes which post: distinct (user_id, post_id) of likes that count at least one, whatever their time."""
    likes = snapshot(reactions, rules.activity_snapshot).where((F.col("kind") == "like") & (F.col("target_type") == rules.like_target) & (F.col("like_count") >= 1))
    return likes.select("user_id", F.col("target_id").alias("post_id")).distinct()


def like_exchange_pairs(reactions: DataFrame, posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Pairs of users who like each other's posts, with the share of each one's liking that goes to the other.

    Both directions of a pair meet by grouping under the ordered pair, so no like is
    joined with another.  A viral post's likes can be split among tasks."""
    authors = posts.select("post_id", "author_id").distinct()
    given = split_join(post_likes(reactions, rules), authors, "post_id").where("user_id != author_id")
    per_author = given.groupBy("user_id", "author_id").agg(F.count(F.lit(1)).alias("posts"))
    forth = F.col("user_id") < F.col("author_id")
    pairs = per_author.groupBy(F.least("user_id", "author_id").alias("user_a"), F.greatest("user_id", "author_id").alias("user_b")).agg(
        F.sum(F.when(forth, F.col("posts"))).alias("a_to_b"), F.sum(F.when(~forth, F.col("posts"))).alias("b_to_a")
    )
    # A post with several authors counts once in its liker's total.
    totals = given.select("user_id", "post_id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    mutual = pairs.where("a_to_b IS NOT NULL AND b_to_a IS NOT NULL")
    for side in "ab":
        mutual = split_join(mutual, totals.select(F.col("user_id").alias(f"user_{side}"), F.col("total").alias(f"total_{side}")), f"user_{side}")
    return mutual.select("user_a", "user_b", "a_to_b", "b_to_a", F.expr("a_to_b / total_a").alias("a_share"), F.expr("b_to_a / total_b").alias("b_share"))


def author_audiences(reactions: DataFrame, posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Who has liked any post of which author: distinct (author_id, user_id)."""
    authors = posts.select("post_id", "author_id").distinct()
    return split_join(post_likes(reactions, rules), authors, "post_id").select("author_id", "user_id").distinct()


def summarise_audiences(audiences: DataFrame, limits: AudienceRules = AudienceRules(), accuracy: SketchAccuracy = SketchAccuracy()) -> DataFrame:
    """A summary of bounded size for each large enough audience: (author_id, audience, summary), the audience counted exactly."""
    summary = F.theta_sketch_agg("user_id", accuracy.audience_lg_k).alias("summary")
    return audiences.groupBy("author_id").agg(F.count(F.lit(1)).alias("audience"), summary).where(F.col("audience") >= limits.least_audience)


def compare_audiences(summaries: DataFrame, pairs: DataFrame, accuracy: SketchAccuracy = SketchAccuracy()) -> DataFrame:
    """Estimated overlap and joint reach of any (author_a, author_b), from the stored summaries alone.

    Both audiences are sampled down to the users that their union's summary holds, so
    equal audiences overlap by exactly 1 and separate ones by 0."""
    for side in "ab":
        own = summaries.select(F.col("author_id").alias(f"author_{side}"), F.col("audience").alias(f"size_{side}"), F.col("summary").alias(f"summary_{side}"))
        pairs = pairs.join(own, f"author_{side}")
    either = F.theta_union("summary_a", "summary_b", accuracy.audience_lg_k)
    both = F.theta_intersection(F.theta_intersection("summary_a", "summary_b"), either)
    rows = pairs.select("author_a", "author_b", "size_a", "size_b", (F.theta_sketch_estimate(both) / F.theta_sketch_estimate(either)).alias("overlap_estimate"))
    return rows.select("author_a", "author_b", "overlap_estimate", F.expr("(size_a + size_b) / (1 + overlap_estimate)").alias("reach_estimate"))


def overlapping_pairs(audiences: DataFrame, sizes: DataFrame, limits: AudienceRules = AudienceRules()) -> DataFrame:
    """Pairs of authors that can share ``least_overlap`` of their joint audience; none that does is missing.

    Two such authors share at least that part of either audience.  So each author can
    leave out nearly as many likers, those who like the most authors, and still meets the
    other through a shared liker.  This keeps accounts that like everybody from pairing
    all authors.  What a pair shares can exceed the likers it met through only by those
    that one of the two left out, which settles most pairs."""
    least = F.lit(limits.least_overlap * (1 - 1e-9))  # so that rounding excludes no pair right at the limit
    liked = audiences.join(sizes.select("author_id", "audience"), "author_id")
    reach = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("authors"))
    liked = cut_lineage(split_join(liked, reach, "user_id"))
    # Likers by the number of authors they like: a short list for each author, however large the audience.
    levels = liked.groupBy("author_id", "audience", "authors").agg(F.count(F.lit(1)).alias("users"))
    above = F.sum("users").over(Window.partitionBy("author_id").orderBy(F.desc("authors")))
    cuts = levels.withColumn("above", above).withColumn("kept", F.col("above") >= F.ceil(F.col("audience") * least))
    cuts = cuts.groupBy("author_id").agg(
        F.max(F.when(F.col("kept"), F.col("authors"))).alias("cut"), F.coalesce(F.max(F.when(~F.col("kept"), F.col("above"))), F.lit(0)).alias("left_out")
    )
    met = liked.join(cuts, "author_id").where("authors <= cut")
    side = {s: met.select("user_id", F.struct("author_id", "audience", "cut", "left_out").alias(s)) for s in "ab"}
    pairs = side["a"].join(side["b"], "user_id").where((F.col("a.author_id") < F.col("b.author_id")) & (F.least("a.audience", "b.audience") >= least * F.greatest("a.audience", "b.audience")))
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    most = F.col("shared") + F.when(F.col("a.cut") <= F.col("b.cut"), F.col("a.left_out")).otherwise(F.col("b.left_out"))
    return pairs.where(most * (1 + least) >= least * (F.col("a.audience") + F.col("b.audience"))).select(F.col("a.author_id").alias("author_a"), F.col("b.author_id").alias("author_b"))


def author_audience_overlap(
    reactions: DataFrame,
    posts: DataFrame,
    rules: CommunityRules = COMMUNITY_AS_WRITTEN,
    limits: AudienceRules = AudienceRules(),
    accuracy: SketchAccuracy = SketchAccuracy(),
) -> DataFrame:
    """How far the audiences of popular authors overlap, and how many users two of them reach together.

    The audiences' summaries are stored first, and pairs are compared by them."""
    audiences = cut_lineage(author_audiences(reactions, posts, rules))
    summaries = cut_lineage(summarise_audiences(audiences, limits, accuracy))
    compared = compare_audiences(summaries, overlapping_pairs(audiences, summaries, limits), accuracy)
    return compared.where(F.col("overlap_estimate") >= limits.reported_overlap)


def counted_posts(posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Dated live posts that count as posts."""
    return live_posts(posts, rules).where((F.col("unmark") == rules.counted_unmark) & F.col("post_date").isNotNull())


def author_cohort_retention(posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Per month of first posting and month since: the cohort's authors and those of them who posted then.

    An author's months are a set no longer than the calendar.  The grid of cohorts and
    months is spread from the few cohort rows, so months without anyone appear too."""
    months = counted_posts(posts, rules).groupBy("author_id").agg(F.collect_set(month_start(F.col("post_date"))).alias("months"))
    since = F.explode(F.transform("months", lambda m: F.months_between(m, F.array_min("months")).cast("int"))).alias("months_later")
    active = months.select(F.array_min("months").alias("cohort_month"), F.array_max("months").alias("last"), since)
    counts = active.groupBy("cohort_month", "months_later").agg(F.count(F.lit(1)).alias("active_authors"), F.max("last").alias("last"))
    cohorts = counts.groupBy("cohort_month").agg(F.max(F.when(F.col("months_later") == 0, F.col("active_authors"))).alias("cohort_size"), F.max("last").alias("last"))
    latest = F.max("last").over(Window.partitionBy(F.lit(0)))  # a row for each month at most
    span = F.months_between(latest, F.col("cohort_month")).cast("int").alias("span")
    grid = cohorts.select("cohort_month", "cohort_size", span)
    grid = grid.select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), "span")).alias("months_later"))
    rows = grid.join(counts.drop("last"), ["cohort_month", "months_later"], "left").withColumn("active_authors", zero_fill(F.col("active_authors")))
    return rows.select("cohort_month", "months_later", "cohort_size", "active_authors", F.expr("active_authors / cohort_size").alias("retention"))


def _weeks_back(cutoff: dt.date) -> Column:
    """Whole weeks from a post's date to the cutoff: 1 for the seven days before it."""
    return F.floor((F.datediff(F.lit(cutoff), F.col("post_date")) - 1) / 7).cast("int") + 1


def inactive_author_forecast(
    posts: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN, past_weeks: int = 40, habit_weeks: int = 52, prior: float = 20.0
) -> DataFrame:
    """Risk that an author posts nothing in the week from ``rules.week`` on, and whether that came true.

    Authors are likened by how much they posted in the last ``habit_weeks`` and how many
    weeks ago they last did, both on a doubling scale.  The risk is the share of authors
    alike who paused in the ``past_weeks`` before, each taken as a forecast of its own,
    drawn towards the overall share by ``prior`` made-up authors.  Only counts of posts
    before the week enter, so later rows change no risk.  Without any past week to learn
    from it is one half."""
    cutoff = rules.week.start
    dated = counted_posts(posts, rules).where(F.col("post_date") <= F.lit(rules.week.end))
    weekly = dated.groupBy("author_id", _weeks_back(cutoff).alias("back")).agg(F.count(F.lit(1)).alias("posts"))
    authors = weekly.groupBy("author_id").agg(
        F.collect_list(F.when(F.col("back") > 0, F.struct("back", "posts"))).alias("weeks"), F.max(F.col("back") <= 0).alias("posted")
    )
    at = authors.where(F.size("weeks") > 0).select("author_id", "weeks", "posted", F.explode(F.sequence(F.lit(0), F.lit(past_weeks))).alias("at"))
    earlier = F.filter("weeks", lambda w: w["back"] > F.col("at"))
    habit = F.aggregate(F.filter(earlier, lambda w: w["back"] <= F.col("at") + habit_weeks), F.lit(0).cast("long"), lambda n, w: n + w["posts"])
    pause = F.array_min(F.transform(earlier, lambda w: w["back"])) - F.col("at")
    paused = F.when(F.col("at") == 0, ~F.col("posted")).otherwise(~F.exists("weeks", lambda w: w["back"] == F.col("at")))
    rows = at.where(F.exists("weeks", lambda w: w["back"] > F.col("at"))).select(
        "author_id", "at", paused.alias("inactive"), F.floor(F.log2(habit + 1)).alias("habit"), F.floor(F.log2(pause)).alias("pause")
    )
    past = rows.where("at > 0").groupBy("habit", "pause").agg(F.count(F.lit(1)).alias("seen"), F.count_if("inactive").alias("paused"))
    everyone = Window.partitionBy(F.lit(0))  # a row for each step of the two scales
    overall = F.sum("paused").over(everyone) / F.sum("seen").over(everyone)
    alike = past.select("habit", "pause", ((F.col("paused") + prior * overall) / (F.col("seen") + prior)).alias("own"))
    usual = past.agg(F.sum("paused") / F.sum("seen")).scalar()
    now = rows.where("at = 0").join(F.broadcast(alike), ["habit", "pause"], "left")
    return now.select("author_id", F.coalesce("own", usual, F.lit(0.5)).alias("risk"), "inactive")


def rolling_active_users(comments: DataFrame, reactions: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Per day the exact number of distinct users active on it, in the last 7 days and in the last 28.

    A user counts from an active day until the next one, or until the window has
    passed.  So each user's days are read once, and only the number of days with the
    same date and the same wait for the next is spread over the days that they reach."""
    last = rules.activity_snapshot
    reacted = snapshot(reactions, last).select(F.to_date("created_ts").alias("day"), "user_id")
    commented = snapshot(comments, last).select(F.to_date(id_time(F.col("comment_id"))).alias("day"), F.col("author_id").alias("user_id"))
    days = reacted.unionByName(commented).where(F.col("day") <= F.lit(last)).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    waits = days.select("day", F.least(F.datediff(following, "day"), F.lit(REACH_DAYS)).alias("wait"))
    waits = waits.groupBy("day", F.coalesce("wait", F.lit(REACH_DAYS)).alias("wait")).agg(F.count(F.lit(1)).alias("users"))
    reached = waits.select("day", "users", F.explode(F.expr("sequence(0, wait - 1)")).alias("since"))
    counts = reached.groupBy(F.date_add("day", F.col("since")).alias("day")).agg(
        *[F.sum(F.when(F.col("since") < span, F.col("users")).otherwise(0)).alias(f"users_{span}") for span in (1, 7, REACH_DAYS)]
    )
    calendar = waits.agg(F.min("day").alias("first")).where("first IS NOT NULL")
    calendar = calendar.select(F.explode(F.sequence("first", F.lit(last))).alias("day"))
    return calendar.join(counts, "day", "left").select("day", *[zero_fill(F.col(f"users_{span}")).alias(f"users_{span}") for span in (1, 7, REACH_DAYS)])


def post_counter_audit(posts: DataFrame, reactions: DataFrame, comments: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Live posts of the year whose stored counters are missing or differ from the likes, comments and bookmarks on record.

    Repeated rows count once.  All sources are aggregated together, one shuffle for all."""

    def recorded(rows: DataFrame, keep: Column, value: Column, name: str) -> MeasureSource:
        own = rows.where(keep).distinct().select(F.col("target_id").alias("post_id"), value.alias(f"_{name}"))
        return MeasureSource(own, (F.sum(f"_{name}").alias(f"{name}_recorded"),))

    kind, target, one = F.col("kind"), F.col("target_type"), F.lit(1).cast("long")
    reacted = snapshot(reactions, rules.activity_snapshot)
    commented = snapshot(comments, rules.activity_snapshot).select("comment_id", "target_type", "target_id")
    stored = live_posts(posts, rules).where(day_in(F.col("post_date"), rules.year.start, rules.year.end))
    counters = {"likes": "likes", "comments": "comments", "bookmarks": "favorites"}
    stored = stored.select("post_id", F.lit(True).alias("_post"), *[F.col(column).alias(f"_stored_{name}") for name, column in counters.items()])
    sources = [
        MeasureSource(stored, (F.max("_post").alias("post"), *[F.max(f"_stored_{name}").alias(f"{name}_stored") for name in counters])),
        recorded(reacted, (kind == "like") & (target == rules.like_target), zero_fill(F.col("like_count")), "likes"),
        recorded(commented, target == rules.comment_target, one, "comments"),
        recorded(reacted, (kind == "bookmark") & (target == rules.bookmark_target), one, "bookmarks"),
    ]
    rows = aggregate_sources("post_id", sources).where("post")
    rows = rows.select("post_id", *[c for n in counters for c in (F.col(f"{n}_stored"), zero_fill(F.col(f"{n}_recorded")).alias(f"{n}_recorded"))])
    return rows.where(" OR ".join(f"NOT {n}_stored <=> {n}_recorded" for n in counters))


# ------------------------------------------------------------------ jobs over a warehouse folder


def run_like_exchange_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return like_exchange_pairs(wh.table("reactions"), wh.table("posts"))


def run_author_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return author_audience_overlap(wh.table("reactions"), wh.table("posts"))


def run_author_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_cohort_retention(Warehouse(spark, data_dir).table("posts"))


def run_inactive_author_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return inactive_author_forecast(Warehouse(spark, data_dir).table("posts"))


def run_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return rolling_active_users(wh.table("comments"), wh.table("reactions"))


def run_post_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return post_counter_audit(wh.table("posts"), wh.table("reactions"), wh.table("comments"))
