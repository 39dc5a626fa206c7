"""Physical plans: filters reach the scans, unused columns are not read, no Python
evaluation or Cartesian product appears, and the feature table aggregates once."""

from __future__ import annotations

import re

import pytest

from fitledger.catalog import REPORTS
from fitledger.plans import community, history, settlement

BATCH_REPORTS = [name for name in REPORTS if not name.endswith("_stream") and name not in {
    "user_engagement_clusters", "punishment_risk_model", "absence_risk_model", "author_influence_rank",
    "coteaching_components", "heavy_reactors",
}]


def plan_text(df) -> str:
    """The formatted physical plan, with scan metadata (filters, read schema) in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_or_cartesian_product(spark, data_root, name):
    text = plan_text(REPORTS[name](spark, str(data_root / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


def test_snapshot_and_period_filters_reach_the_scan(spark, data_root):
    text = plan_text(settlement.run_period_assignments(spark, str(data_root / "sf0.001")))
    assert "EqualTo(snapshot_date,2019-07-24)" in text
    assert "GreaterThanOrEqual(start_ts,2019-06-26T00:00)" in text
    assert "LessThan(start_ts,2019-07-26T00:00)" in text


def test_post_content_is_never_read_by_the_score(spark, data_root):
    text = plan_text(community.run_community_score(spark, str(data_root / "sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and not [s for s in schemas if "content" in s]


def test_weeks_of_the_score_history_are_not_aggregated(spark, data_root):
    text = history.run_community_score_history(spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    above: list[tuple[int, str]] = []
    for line in text.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, node) for d, node in above if d < depth] + [(depth, line.strip(" :+-").split(" ")[0])]
        if "explode(" in line and line.strip(" :+-").startswith("Generate"):
            nodes = [node for _, node in above]
            assert "Aggregate" not in nodes[len(nodes) - nodes[::-1].index("Window") : -1]
            return
    raise AssertionError("no weeks are generated")


def test_snapshot_partitions_are_pruned(spark, data_root, scratch):
    source = str(data_root / "sf0.001")
    partitioned = scratch / "warehouse"
    spark.read.parquet(f"{source}/assignments.parquet").write.partitionBy("snapshot_date").parquet(
        str(partitioned / "assignments"))
    for name in ("sessions", "coaches"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(str(partitioned / name))
    for attempt in range(2):  # first read checks the schema, the second uses the declared one
        df = settlement.run_session_settlement(spark, str(partitioned))
        text = plan_text(df)
        assert re.search(r"PartitionFilters: \[isnotnull\(snapshot_date#\d+\), \(snapshot_date#\d+ = 2019-07-24\)\]", text)
        expected = settlement.run_session_settlement(spark, source)
        assert sorted(map(repr, df.collect())) == sorted(map(repr, expected.collect()))
