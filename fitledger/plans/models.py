"""Learned reports on top of the community features and the class schedule.

* ``user_engagement_clusters``: k-means segments of scored users over
  log-scaled, standardised features.
* ``punishment_risk_model``: logistic regression learning, from features
  observed before a cutoff date, which users receive a punishment decision
  after it; every scored user is then scored from current features.
* ``absence_risk_model``: logistic regression over hashed coach, the coach's
  role and region, venue, hour and weekday of finished sessions, predicting late
  or absent outcomes for the sessions still scheduled.
* ``score_weight_refit``: the score's divisors and weights refitted to current
  data so that every component again has its intended share of the score.

All fitting runs in Spark ML (distributed aggregation over partitions); hashed
categorical features keep the model width fixed however many coaches and
venues exist.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections import ChainMap
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..rules import COMMUNITY_AS_WRITTEN, SETTLEMENT_AS_WRITTEN, CommunityRules, DateWindow, SettlementRules
from ..sources import Warehouse, cut_lineage, snapshot
from .coaching import coach_roster_current, session_current
from .community import load_tables, score_numerators, user_feature_table

MODEL_FEATURES = [
    "follower_points", "week_posts", "year_posts", "campaign_posts", "shares_received", "likes_received",
    "comments_received", "bookmarks_received", "comments_sent", "bookmarks_made", "likes_sent", "hot",
    "featured", "verifications", "bad_labels",
]


MAX_ITERATIONS = 200


def _fit(stages: list, rows: DataFrame) -> PipelineModel:
    """Fit the stages; warns if the last one stopped at its iteration limit before it converged."""
    model = Pipeline(stages=stages).fit(rows)
    summary = model.stages[-1].summary
    used = summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
    if used >= MAX_ITERATIONS:
        warnings.warn(f"{type(stages[-1]).__name__} did not converge in {MAX_ITERATIONS} iterations", stacklevel=3)
    return model


def _log_features(features: DataFrame, columns: list[str]) -> list:
    return [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c) for c in columns]


def user_engagement_clusters(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Segment of every feature row: (user_id, followers, segment, distance to its centre)."""
    # iterative fitting re-reads its input; materialise it once instead of recomputing the features
    prepared = cut_lineage(features.select("user_id", "followers", *_log_features(features, MODEL_FEATURES)))
    stages = [
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="segment", maxIter=MAX_ITERATIONS),
    ]
    model = _fit(stages, prepared)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(prepared)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(vector_to_array(F.col("_x")), F.element_at(centre_col, F.col("segment") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
    return scored.select("user_id", "followers", F.col("segment").cast("int").alias("segment"), distance.alias("distance"))


def _history_rules(rules: CommunityRules, cutoff: dt.date) -> CommunityRules:
    """The scoring rules moved so that the year and week end the day before ``cutoff``."""
    last = cutoff - dt.timedelta(days=1)
    return replace(
        rules,
        year=DateWindow(last - dt.timedelta(days=364), last),
        week=DateWindow(last - dt.timedelta(days=6), last),
    )


def _punishments(reports: DataFrame, rules: CommunityRules, start: dt.date | None, end: dt.date | None) -> DataFrame:
    rows = snapshot(reports, rules.activity_snapshot).where(F.col("decision") == rules.punish_decision)
    if start is not None:
        rows = rows.where(F.col("created_ts") >= F.lit(start.isoformat()).cast("timestamp_ntz"))
    if end is not None:
        rows = rows.where(F.col("created_ts") < F.lit(end.isoformat()).cast("timestamp_ntz"))
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))


def _risk_frame(tables: dict[str, DataFrame], rules: CommunityRules, cutoff: dt.date) -> DataFrame:
    features = user_feature_table(tables, rules).drop("punishments")
    prior = _punishments(tables["reports"], rules, None, cutoff).withColumnRenamed("_n", "prior_punishments")
    return features.join(prior, "user_id", "left").fillna(0, ["prior_punishments"])


def features_before(tables: dict[str, DataFrame], rules: CommunityRules, cutoff: dt.date) -> DataFrame:
    """The features as they were on the day before ``cutoff``: no later activity, label or punishment."""
    tags = tables["post_tags"].where(F.col("tagged_ts") < F.lit(cutoff.isoformat()).cast("timestamp_ntz"))
    return _risk_frame(ChainMap({"post_tags": tags}, tables), _history_rules(rules, cutoff), cutoff)


def punishment_risk_model(
    tables: dict[str, DataFrame],
    rules: CommunityRules = COMMUNITY_AS_WRITTEN,
    cutoff: dt.date = dt.date(2019, 2, 26),
) -> DataFrame:
    """Risk of a punishment decision for every scored user: (user_id, followers,
    prior_punishments, risk).  Training rows are the features as of ``cutoff``
    labelled by a punishment created on or after it."""
    columns = [*MODEL_FEATURES, "prior_punishments"]
    train = features_before(tables, rules, cutoff)
    later = _punishments(tables["reports"], rules, cutoff, None).select("user_id", F.lit(1.0).alias("_later"))
    train = cut_lineage(
        train.join(later, "user_id", "left").select(
            *_log_features(train, columns), F.coalesce(F.col("_later"), F.lit(0.0)).alias("label")
        )
    )
    stages = [
        VectorAssembler(inputCols=columns, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", maxIter=MAX_ITERATIONS, regParam=0.01),
    ]
    model = _fit(stages, train)
    current = _risk_frame(tables, rules, rules.activity_snapshot + dt.timedelta(days=1))
    prior = F.col("prior_punishments").alias("_prior")
    scored = model.transform(current.select("user_id", "followers", prior, *_log_features(current, columns)))
    return scored.select(
        "user_id", "followers", F.col("_prior").alias("prior_punishments"), vector_to_array("probability")[1].alias("risk")
    )


def absence_rows(assignments: DataFrame, sessions: DataFrame, coaches: DataFrame) -> DataFrame:
    """Current version of each session with each of its assigned coaches (or none),
    and its hashed-feature inputs; ``assignments`` holds one snapshot."""
    current = session_current(sessions)
    assigned = assignments.select("session_id", "coach_id").distinct()
    roster = coach_roster_current(coaches).select("coach_id", "occupation_type", "region")
    rows = current.join(assigned, "session_id", "left").join(roster, "coach_id", "left")
    return rows.select(
        "session_id", "coach_id", "venue", "start_ts", "status", "abnormal_type",
        F.coalesce(F.col("coach_id"), F.lit("none")).alias("f_coach"),
        F.coalesce(F.col("occupation_type"), F.lit("none")).alias("f_role"),
        F.coalesce(F.col("region"), F.lit("none")).alias("f_region"),
        F.coalesce(F.col("venue"), F.lit("none")).alias("f_venue"),
        F.hour("start_ts").cast("string").alias("f_hour"),
        F.dayofweek("start_ts").cast("string").alias("f_weekday"),
    )


def absence_risk_model(
    assignments: DataFrame,
    sessions: DataFrame,
    coaches: DataFrame,
    rules: SettlementRules = SETTLEMENT_AS_WRITTEN,
    scheduled_status: int = 0,
    num_features: int = 1 << 16,
) -> DataFrame:
    """Late-or-absent risk for scheduled sessions: (session_id, coach_id, venue,
    start_ts, risk), learned from finished sessions and the assignments of the
    rules' snapshot."""
    rows = absence_rows(snapshot(assignments, rules.snapshot), sessions, coaches)
    inputs = ["f_coach", "f_role", "f_region", "f_venue", "f_hour", "f_weekday"]
    hasher = FeatureHasher(inputCols=inputs, outputCol="_x", numFeatures=num_features)
    past = cut_lineage(
        rows.where(F.col("status") == rules.finished_status).withColumn(
            "label", F.coalesce(F.col("abnormal_type").isin("late", "absent"), F.lit(False)).cast("double")
        )
    )
    model = _fit([hasher, LogisticRegression(featuresCol="_x", labelCol="label", maxIter=MAX_ITERATIONS, regParam=0.01)], past)
    upcoming = rows.where(F.col("status") == scheduled_status)
    return model.transform(upcoming).select(
        "session_id", "coach_id", "venue", "start_ts", vector_to_array("probability")[1].alias("risk")
    )


def score_weight_refit(features: DataFrame, rules: CommunityRules = COMMUNITY_AS_WRITTEN) -> DataFrame:
    """Divisor, weight and share of the score of each component, as written and refitted.

    A component's share is its mean size over all users relative to the sum of all
    components'.  Its intended share is its full weight relative to the others':
    the scale of a normalised component, the points of the top follower band, the
    points of one verification.  Refitted divisors are the current greatest values;
    refitted weights give every component its intended share and keep the mean
    size of the score.  A component that no user has yet keeps its divisor and
    weight and takes no share."""
    m = rules.model
    verify = m.verify_points * m.verify_weight
    numerators = {"follower": F.col("follower_points"), **score_numerators(), "verification": F.col("verifications")}
    written = {  # divisor, weight, full weight
        "follower": (1.0, m.follower_weight, rules.bands.points[-1] * m.follower_weight),
        "engagement": (m.engagement_divisor, m.engagement_scale, m.engagement_scale),
        "content": (m.content_divisor, m.content_scale, m.content_scale),
        "penalty": (m.penalty_divisor, m.penalty_scale, m.penalty_scale),
        "verification": (1.0, verify, verify),
    }
    stats = features.agg(F.array(*[
        F.struct(
            F.lit(name).alias("component"),
            *[F.lit(float(v)).alias(c) for c, v in zip(("divisor", "weight", "full"), written[name], strict=True)],
            F.coalesce(F.avg(value), F.lit(0.0)).alias("mean"),
            F.max(value).cast("double").alias("greatest"),
        )
        for name, value in numerators.items()
    ]).alias("parts"))

    def total(value) -> Column:
        return F.aggregate("parts", F.lit(0.0), lambda so_far, p: so_far + value(p))

    def size(p: Column) -> Column:
        return p["mean"] / p["divisor"] * p["weight"]

    sums = stats.select(
        F.explode("parts").alias("p"),
        total(size).alias("size"),
        total(lambda p: F.when(p["mean"] > 0, p["full"]).otherwise(0.0)).alias("full"),
    )
    p, used = F.col("p"), F.col("p.mean") > 0
    fitted = sums.select(
        "p", "size",
        F.when(used, F.try_divide(p["full"], F.col("full"))).otherwise(0.0).alias("intended_share"),
        F.when(used, p["greatest"]).otherwise(p["divisor"]).alias("divisor_refit"),
    )
    refit = F.try_divide(F.col("intended_share") * F.col("size") * F.col("divisor_refit"), p["mean"])
    fitted = fitted.withColumn("weight_refit", F.when(used, refit).otherwise(p["weight"]))
    return fitted.select(
        "p.component",
        "intended_share",
        p["divisor"].alias("divisor_as_written"),
        p["weight"].alias("weight_as_written"),
        F.coalesce(F.try_divide(size(p), F.col("size")), F.lit(0.0)).alias("share_as_written"),
        "divisor_refit",
        "weight_refit",
    )


# ------------------------------------------------------------------ jobs over a warehouse folder


def run_user_engagement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_engagement_clusters(user_feature_table(load_tables(spark, data_dir)))


def run_punishment_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return punishment_risk_model(load_tables(spark, data_dir))


def run_absence_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return absence_risk_model(wh.table("assignments"), wh.table("sessions"), wh.table("coaches"))


def run_score_weight_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_weight_refit(user_feature_table(load_tables(spark, data_dir)))
