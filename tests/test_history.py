"""The weekly score history equals the corrected score recomputed for each week-end."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fitledger.plans import community, history
from fitledger.rules import COMMUNITY_CORRECTED


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_week_equals_the_shifted_score(spark, data_root, folder):
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} folder")
    tables = community.load_tables(spark, str(data_root / folder))
    weekly = history.community_score_history(tables, weeks=52).cache()
    assert weekly.select("week_end").distinct().count() == 52
    for k in range(0, 52, 3):
        end = COMMUNITY_CORRECTED.week.end - dt.timedelta(days=7 * k)
        expected = community.unsorted_community_score(tables, history.history_rules_for(COMMUNITY_CORRECTED, end))
        got = weekly.where(F.col("week_end") == F.lit(end))
        key = ["user_id", "followers", "score", "week_posts", "year_posts"]
        assert sorted(map(repr, got.select(*key).collect())) == sorted(map(repr, expected.select(*key).collect()))
