"""Approximate dashboards: distinct likers, daily active users, score deciles and
heavy reactors.

Score quantiles over any range of weeks come from one stored KLL summary for each week.
Distinct counts use HLL sketches, which merge map-side into fixed-size buffers,
so a hot post or a busy day costs the same shuffle as a quiet one; small sets
stay in the sketch's exact list mode.  Deciles use ``percentile_approx`` with a
bounded summary per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import id_time
from ..rules import COMMUNITY_AS_WRITTEN, CommunityRules, SketchAccuracy
from ..sources import Warehouse, cut_lineage, snapshot
from .community import load_tables, unsorted_community_score
from .history import community_score_history


def _estimate(col: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_distinct_likers(
    reactions: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN, accuracy: SketchAccuracy = SketchAccuracy()
) -> DataFrame:
    """Estimated distinct likers per liked target, from an HLL sketch per target."""
    likes = snapshot(reactions, rules.activity_snapshot).where(F.col("kind") == "like")
    return likes.groupBy("target_id").agg(_estimate("user_id", accuracy.distinct_likers_lg_k).alias("likers_estimate"))


def approx_daily_active_users(
    comments: DataFrame,
    reactions: DataFrame,
    rules: CommunityRules = COMMUNITY_AS_WRITTEN,
    accuracy: SketchAccuracy = SketchAccuracy(),
) -> DataFrame:
    """Distinct users per day with a reaction (dated by its creation time) or a
    comment (dated by the time in its id)."""
    reacted = snapshot(reactions, rules.activity_snapshot).where(F.col("created_ts").isNotNull()).select(
        F.to_date("created_ts").alias("day"), "user_id"
    )
    commented = (
        snapshot(comments, rules.activity_snapshot)
        .select(F.to_date(id_time(F.col("comment_id"))).alias("day"), F.col("author_id").alias("user_id"))
        .where(F.col("day").isNotNull())
    )
    events = reacted.unionByName(commented)
    return events.groupBy("day").agg(_estimate("user_id", accuracy.daily_users_lg_k).alias("users_estimate"))


def approx_score_quantiles(scores: DataFrame, accuracy: SketchAccuracy = SketchAccuracy()) -> DataFrame:
    """Approximate quantiles of the non-NULL scores, one row per requested quantile."""
    qs = list(accuracy.quantiles)
    summary = scores.where(F.col("score").isNotNull()).agg(
        F.percentile_approx("score", qs, accuracy.quantile_accuracy).alias("_v")
    )
    pairs = summary.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("score"))).alias("p"))
    return pairs.select(F.col("p.q").alias("q"), F.col("p.score").alias("score"))


def summarise_scores(history: DataFrame, accuracy: SketchAccuracy = SketchAccuracy()) -> DataFrame:
    """One KLL summary of all scores of each week: (week_end, summary)."""
    scores = history.where(F.col("score").isNotNull()).groupBy("week_end")
    return scores.agg(F.kll_sketch_agg_double("score", F.lit(accuracy.score_summary_k)).alias("summary"))


def score_quantile_ranges(summaries: DataFrame, accuracy: SketchAccuracy = SketchAccuracy()) -> DataFrame:
    """Approximate quantiles of the pooled scores of every range of weeks, from the weeks' summaries alone.

    The rows are as few as the pairs of weeks, whatever the number of users."""
    weeks = summaries.agg(F.collect_set("week_end").alias("weeks"))
    ranges = weeks.select("weeks", F.explode("weeks").alias("first_week"))
    ranges = ranges.select("*", F.explode(F.filter("weeks", lambda w: w >= F.col("first_week"))).alias("last_week"))
    covered = F.filter("weeks", lambda w: w.between(F.col("first_week"), F.col("last_week")))
    pooled = ranges.select("first_week", "last_week", F.explode(covered).alias("week_end")).join(summaries, "week_end")
    pooled = pooled.groupBy("first_week", "last_week").agg(F.kll_merge_agg_double("summary", F.lit(accuracy.score_summary_k)).alias("summary"))
    qs = F.array(*[F.lit(q) for q in accuracy.quantiles])
    found = F.explode(F.arrays_zip(qs.alias("q"), F.kll_sketch_get_quantile_double("summary", qs).alias("score")))
    asked = pooled.select("first_week", "last_week", F.kll_sketch_get_n_double("summary").alias("scores"), found.alias("found"))
    return asked.select("first_week", "last_week", "found.q", "scores", "found.score")


def heavy_reactors(
    reactions: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN, accuracy: SketchAccuracy = SketchAccuracy()
) -> DataFrame:
    """Users holding at least ``heavy_share`` of all reaction rows of the snapshot.

    Per-user row counts combine map-side, so the automated account that holds a
    tenth of the rows adds one partial count per task; the total row count is
    one scalar read back to the driver.  Counts are exact."""
    rows = snapshot(reactions, rules.activity_snapshot)
    total = rows.count()
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(accuracy.heavy_share * total)).select(
        "user_id", F.col("_n").cast("double").alias("rows_estimate")
    )


def run_approx_distinct_likers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_likers(Warehouse(spark, data_dir).table("reactions"))


def run_approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return approx_daily_active_users(wh.table("comments"), wh.table("reactions"))


def run_approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_score_quantiles(unsorted_community_score(load_tables(spark, data_dir)))


def run_heavy_reactors(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_reactors(Warehouse(spark, data_dir).table("reactions"))


def run_score_quantile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quantiles of every range of the year's weeks; the weekly summaries are stored in a run folder first."""
    return score_quantile_ranges(cut_lineage(summarise_scores(community_score_history(load_tables(spark, data_dir)))))
