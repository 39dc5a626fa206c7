"""Scores brought from one snapshot to the next equal those computed in full; summaries answer for any weeks."""

from __future__ import annotations

import bisect
import datetime as dt
from dataclasses import replace

import pytest

from fitledger.plans import community, score_upkeep, sketches
from fitledger.rules import COMMUNITY_CORRECTED, REACTION_SNAPSHOTS

from .helpers import normalise


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_updated_scores_equal_a_full_run(spark, data_root, scratch, folder):
    tables = community.load_tables(spark, str(data_root / folder))

    def full(day):
        return community.unsorted_community_score(tables, replace(COMMUNITY_CORRECTED, activity_snapshot=day))

    path = str(scratch / "scores")
    stored = score_upkeep.store_scores(tables, path, REACTION_SNAPSHOTS.old)
    columns = community.SCORE_COLUMNS
    old = full(REACTION_SNAPSHOTS.old).collect()
    assert normalise(stored.current().select(columns).collect()) == normalise(old)
    report = score_upkeep.update_scores(tables, path).collect()
    new = full(REACTION_SNAPSHOTS.new).collect()
    assert normalise(stored.current().select(columns).collect()) == normalise(new)

    before = {(r.user_id, r.followers): r for r in old}
    expected = set()
    for row in new:
        was = before[row.user_id, row.followers]
        changed = tuple(m for m in score_upkeep.MEASURES if row[m] != was[m])
        if changed:
            expected.add((row.user_id, row.followers, changed, round(was.score, 9), round(row.score, 9)))
    assert expected
    assert {(r.user_id, r.followers, tuple(r.changed), round(r.old_score, 9), round(r.new_score, 9)) for r in report} == expected
    assert len(report) == len(expected)

    assert score_upkeep.update_scores(tables, path).count() == 0  # the same snapshot again
    assert normalise(stored.current().select(columns).collect()) == normalise(new)


def test_quantiles_of_week_ranges_lie_near_their_ranks(spark):
    weeks = [dt.date(2019, 8, 4), dt.date(2019, 8, 11), dt.date(2019, 8, 18)]
    scores = {w: [float((i * i) % (97 * (k + 1))) for i in range(4000)] for k, w in enumerate(weeks)}
    rows = [(w, s) for w, own in scores.items() for s in own] + [(weeks[0], None)]
    summaries = sketches.summarise_scores(spark.createDataFrame(rows, "week_end date, score double"))
    found = sketches.score_quantile_ranges(summaries).collect()
    assert len(found) == 6 * 9
    for r in found:
        pooled = sorted(s for w in weeks if r.first_week <= w <= r.last_week for s in scores[w])
        assert r.scores == len(pooled)
        low, high = bisect.bisect_left(pooled, r.score) + 1, bisect.bisect_right(pooled, r.score)
        assert low <= high and low - 0.01 * len(pooled) - 1 <= r.q * len(pooled) <= high + 0.01 * len(pooled) + 1
