"""Community scores kept up to date from one activity snapshot to the next.

The stored table holds every scored row with its measures before capping.  Between two
snapshots only the difference of each measure is aggregated: rows of the new snapshot
count for it and rows of the old one against it, so rows in both cancel out.  Users
with a difference are scored again from their stored measures; posts, labels and levels
are not read a second time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import zero_fill
from ..operators.measures import MeasureSource, aggregate_sources
from ..rules import COMMUNITY_CORRECTED, REACTION_SNAPSHOTS, CommunityRules, SnapshotPair
from ..sources import StoredTable, cut_lineage, new_run_folder
from . import community as c

MEASURES = ["comments_sent", "bookmarks_made", "likes_sent", "hot", "featured", "punishments", "verifications"]


def _measure_rows(tables: dict[str, DataFrame], rules: CommunityRules) -> dict[str, tuple[DataFrame, str]]:
    """Each measure's rows and the column that is summed."""
    one = {
        "comments_sent": c.comments_sent_source(tables["comments"], rules),
        "bookmarks_made": c.bookmarks_made_source(tables["reactions"], rules),
        "hot": c.hot_post_source(tables["post_honors"], rules),
        "featured": c.featured_post_source(tables["post_honors"], rules),
        "punishments": c.punishment_source(tables["reports"], rules),
        "verifications": c.verification_source(tables["verifications"], rules),
    }
    rows = {name: source.rows.select("user_id", F.lit(1).cast("long").alias(f"_{name}")) for name, source in one.items()}
    likes = c.likes_sent_source(tables["reactions"], rules).rows
    return rows | {"likes_sent": likes.select("user_id", zero_fill(F.col("_like_count")).alias("_likes_sent"))}


def measure_changes(tables: dict[str, DataFrame], rules: CommunityRules, pair: SnapshotPair) -> DataFrame:
    """Per user with a difference: by how much each measure grows from the old snapshot to the new one."""
    sources = []
    for sign, day in ((1, pair.new), (-1, pair.old)):
        for name, rows in _measure_rows(tables, replace(rules, activity_snapshot=day)).items():
            sources.append(MeasureSource(rows.select("user_id", (F.col(f"_{name}") * sign).alias(f"_{name}")), ()))
    total = [F.coalesce(F.sum(f"_{name}"), F.lit(0)).alias(f"{name}_growth") for name in MEASURES]
    return aggregate_sources("user_id", sources, total).where(" OR ".join(f"{name}_growth != 0" for name in MEASURES))


def score_rows(raw: DataFrame, rules: CommunityRules, keep: Sequence[str] = ()) -> DataFrame:
    """Score rows with the likes sent before their cap; the other capped measures don't change between snapshots."""
    features = raw.withColumn("likes_uncapped", zero_fill(F.col("likes_sent")))
    return c.score_components(c.finish_features(features, rules, keep=["likes_uncapped", *keep]), rules)


def with_measures(scored: DataFrame, measures: DataFrame, rules: CommunityRules) -> DataFrame:
    """Rows of ``score_rows`` scored again with new values of ``MEASURES`` for the users in ``measures``."""
    new = measures.select("user_id", *[F.col(name).alias(f"_new_{name}") for name in MEASURES])
    value = {name: F.coalesce(f"_new_{name}", "likes_uncapped" if name == "likes_sent" else name) for name in MEASURES}
    return score_rows(scored.join(new, "user_id", "left").withColumns(value).drop("likes_uncapped"), rules)


def store_scores(tables: dict[str, DataFrame], path: str, day: dt.date, rules: CommunityRules = COMMUNITY_CORRECTED) -> StoredTable:
    """Score every user at the activity snapshot of ``day`` and store the result at ``path``."""
    stored = StoredTable(tables["posts"].sparkSession, path)
    stored.replace(score_rows(c.raw_user_features(tables, replace(rules, activity_snapshot=day)), rules), day.toordinal())
    return stored


def update_scores(
    tables: dict[str, DataFrame], path: str, pair: SnapshotPair = REACTION_SNAPSHOTS, rules: CommunityRules = COMMUNITY_CORRECTED
) -> DataFrame:
    """Bring the scores stored at ``path`` from the old activity snapshot to the new one.

    Returns (user_id, followers, changed, old_score, new_score) for the scored rows whose
    measures, as they enter the score, differ.  Scores that stand at the new snapshot
    already stay as they are, and none is reported."""
    stored = StoredTable(tables["posts"].sparkSession, path)
    if stored.latest_version() not in (pair.old.toordinal(), pair.new.toordinal()):
        raise ValueError(f"the scores at {path} stand at neither {pair.old} nor {pair.new}")
    before = stored.current()
    growth = measure_changes(tables, rules, pair)
    if stored.latest_version() == pair.new.toordinal():
        growth = growth.limit(0)
    growth = cut_lineage(growth)
    old = {name: f"old_{name}" for name in (*MEASURES, "score")}
    value = {name: F.col("likes_uncapped" if name == "likes_sent" else name) + F.col(f"{name}_growth") for name in MEASURES}
    grown = before.join(growth, "user_id").withColumns({new: F.col(name) for name, new in old.items()}).withColumns(value)
    rescored = cut_lineage(score_rows(grown.drop("likes_uncapped"), rules, keep=list(old.values())))
    kept = before.join(growth, "user_id", "left_anti")
    stored.replace(kept.unionByName(rescored.select(*before.columns)), pair.new.toordinal())
    moved = F.array_compact(F.array(*[F.when(F.col(name) != F.col(old[name]), F.lit(name)) for name in MEASURES]))
    report = rescored.select("user_id", "followers", moved.alias("changed"), "old_score", F.col("score").alias("new_score"))
    return report.where(F.size("changed") > 0).distinct()


def run_score_snapshot_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scores of the older activity snapshot, update them to the newer one and report what moved."""
    tables = c.load_tables(spark, data_dir)
    path = new_run_folder(spark, "score_upkeep")
    store_scores(tables, path, REACTION_SNAPSHOTS.old)
    return update_scores(tables, path)
