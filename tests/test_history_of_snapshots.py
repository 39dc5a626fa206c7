"""Histories folded from dated full copies restore each copy exactly."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from fitledger.sources import SCHEMAS, SnapshotHistory

from .helpers import day, table

DAYS = [dt.date(2019, 7, d) for d in (1, 2, 5, 6, 9)]


def copies_of(snapshots: dict[dt.date, list[tuple]]) -> list[tuple]:
    """Versions by going through the snapshots in order."""
    found, lasting = [], {}
    for when in sorted(snapshots):
        now = Counter(snapshots[when])
        for row in set(lasting) | set(now):
            copies, since = lasting.get(row, (0, None))
            if copies != now[row]:
                if copies:
                    found.append((*row, copies, since, when))
                lasting[row] = (now[row], when)
        lasting = {row: kept for row, kept in lasting.items() if kept[0]}
    return found + [(*row, *kept, None) for row, kept in lasting.items()]


def test_history_restores_every_snapshot(spark, scratch):
    pick = random.Random(5)
    start = dt.datetime(2019, 7, 3, 10)
    rows = [(f"r{i}", "s", None if i == 3 else f"c{i % 3}", None if i % 4 == 0 else start) for i in range(9)]
    snapshots = {d: [row for row in rows for _ in range(pick.choice((0, 1, 1, 2)))] for d in DAYS}
    names = ["relation_id", "session_id", "coach_id", "start_ts"]
    history = SnapshotHistory(spark, str(scratch / "history"), SCHEMAS["assignments"])
    assert history.versions().count() == 0
    for d in DAYS:
        added = table(spark, "assignments", [dict(zip(names, row, strict=True), snapshot_date=d) for row in snapshots[d]])
        history.add(added, d)
        history.add(added.limit(0), d)  # already there: nothing changes
    assert history.snapshots() == DAYS
    key = repr
    assert sorted(map(tuple, history.versions().collect()), key=key) == sorted(copies_of(snapshots), key=key)
    for d in DAYS:
        assert sorted(map(tuple, history.restore(d).collect()), key=key) == sorted([(*r, d) for r in snapshots[d]], key=key)


def test_snapshots_come_in_order(spark, scratch):
    history = SnapshotHistory(spark, str(scratch / "history"), SCHEMAS["assignments"])
    rows = table(spark, "assignments", [{"relation_id": "r", "coach_id": "c", "session_id": "s"}] * 3)
    history.add(rows, day("2019-07-02"))
    with pytest.raises(ValueError, match="older"):
        history.add(rows, day("2019-07-01"))
    with pytest.raises(ValueError, match="no snapshot"):
        history.restore(day("2019-07-01"))
    history.add(rows.limit(0), day("2019-07-03"))
    assert history.restore(day("2019-07-03")).count() == 0
    assert history.restore(day("2019-07-02")).count() == 3
