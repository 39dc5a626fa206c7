"""Streams fed in several batches and restarted equal the batch reports."""

from __future__ import annotations

import datetime as dt
import itertools

from fitledger.plans import community, settlement
from fitledger.sources import KeyedTable, Warehouse
from fitledger.streaming import jobs

from .helpers import day, normalise, table


def _split(df, parts):
    """``df`` cut into ``parts`` random pieces."""
    return df.randomSplit([1.0] * parts, seed=3)


def _arrive(pieces, folder):
    """Append pieces to the streamed table folder, one new file each."""
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(folder)


def test_likes_sent_stream_restarts_exactly_once(spark, data_root, scratch):
    source = str(data_root / "sf0.001")
    pieces = _split(Warehouse(spark, source).table("reactions"), 4)
    table, checkpoint, root = f"{scratch}/table", f"{scratch}/checkpoint", f"{scratch}/data"
    # two files arrive, the query stops; the rest arrive, it restarts; then a restart with nothing new
    for arriving in (pieces[:2], pieces[2:], []):
        _arrive(arriving, f"{root}/reactions")
        stream = jobs.stream_table(spark, root, "reactions", max_files_per_trigger=1)
        jobs.start_likes_sent(stream, table, checkpoint).awaitTermination()
    expected = community.run_likes_sent(spark, source)
    assert normalise(jobs.current_likes_sent(spark, table).collect()) == normalise(expected.collect())


def test_attendance_stream_equals_coach_totals(spark, data_root):
    source = str(data_root / "sf0.001")
    streamed = jobs.run_attendance_stream(spark, source)
    totals = settlement.run_attendance_counts(spark, source).where("venue = 'all'").drop("venue")
    assert normalise(streamed.collect()) == normalise(totals.collect())


def _sessions_brute_force(rows, gap=dt.timedelta(minutes=30)):
    out = []
    for user, events in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        events = list(events)
        start = prev = events[0][1]
        n = likes = 0
        for _, t, kind in events:
            if t - prev >= gap:
                out.append((user, start, prev + gap, n, likes))
                start, n, likes = t, 0, 0
            n += 1
            likes += kind == "like"
            prev = t
        out.append((user, start, prev + gap, n, likes))
    return sorted(out)


def test_late_reaction_merges_two_sessions(spark, scratch):
    # reactions made up for the test; the second batch bridges two sessions of u1
    def rows(items):
        return [{"user_id": u, "kind": k, "target_type": "Entry", "target_id": "p", "like_count": 1,
                 "created_ts": t, "snapshot_date": day("2019-08-28")} for u, t, k in items]

    t0 = dt.datetime(2019, 8, 1, 10, 0)
    first = [("u1", t0, "like"), ("u1", t0 + dt.timedelta(minutes=50), "bookmark"), ("u2", t0, "like"),
             ("u2", t0 + dt.timedelta(minutes=30), "like")]
    second = [("u1", t0 + dt.timedelta(minutes=25), "like"), ("u1", t0 + dt.timedelta(hours=5), "like")]
    table_path, checkpoint, root = f"{scratch}/t", f"{scratch}/c", f"{scratch}/data"
    for batch in (first, second):
        table(spark, "reactions", rows(batch)).coalesce(1).write.mode("append").parquet(f"{root}/reactions")
        jobs.start_reaction_sessions(jobs.stream_table(spark, root, "reactions"), table_path, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in jobs.current_reaction_sessions(spark, table_path).collect())
    assert got == _sessions_brute_force(first + second)
    assert [g[3] for g in got if g[0] == "u1"] == [3, 1]


def test_reaction_sessions_stream_matches_brute_force(spark, data_root):
    source = str(data_root / "sf0.001")
    got = sorted(tuple(r) for r in jobs.run_reaction_sessions_stream(spark, source).collect())
    raw = Warehouse(spark, source).table("reactions").where("snapshot_date = date'2019-08-28' and created_ts is not null")
    expected = _sessions_brute_force([(r.user_id, r.created_ts, r.kind) for r in raw.collect()])
    assert got == expected


def test_stream_with_no_retained_rows_reads_empty(spark, scratch):
    # reactions made up for the test; none is a like of a post inside the scoring year
    rows = [{"user_id": "u", "kind": "bookmark", "target_type": "entry", "target_id": "p",
             "created_ts": dt.datetime(2019, 1, 1), "snapshot_date": day("2019-08-28")}]
    table(spark, "reactions", rows).write.parquet(f"{scratch}/data/reactions")
    source = jobs.stream_table(spark, f"{scratch}/data", "reactions")
    jobs.start_likes_sent(source, f"{scratch}/t", f"{scratch}/c").awaitTermination()
    got = jobs.current_likes_sent(spark, f"{scratch}/t")
    assert got.columns == ["user_id", "likes_sent"] and got.count() == 0


def test_late_rows_correct_published_windows(spark, scratch):
    # reactions made up for the test: hours of two days, one of them completed late
    def rows(items):
        return [{"user_id": u, "kind": "like", "target_type": "Entry", "target_id": "p", "like_count": n,
                 "created_ts": t, "snapshot_date": day("2019-08-28")} for u, t, n in items]

    h = dt.datetime(2019, 8, 27, 22)
    first = [("a", h, 1), ("b", h + dt.timedelta(minutes=70), 2), ("b", h + dt.timedelta(hours=5), 4)]
    second = [("c", h + dt.timedelta(minutes=80), 3), ("d", h + dt.timedelta(minutes=20), None)]
    table_path, checkpoint, root, out = f"{scratch}/t", f"{scratch}/c", f"{scratch}/data", f"{scratch}/windows"
    published = []
    for batch in (first, second, []):
        if batch:
            table(spark, "reactions", rows(batch)).write.mode("append").parquet(f"{root}/reactions")
        source = jobs.stream_table(spark, root, "reactions")
        jobs.start_reaction_hourly(source, table_path, checkpoint, windows=out).awaitTermination()
        found = jobs.published_windows(spark, table_path, out).collect()
        published.append(sorted((r.window_start, r.rows, r.like_total) for r in found))
    later = h + dt.timedelta(hours=5)
    assert published[0] == [(h, 1, 1), (h + dt.timedelta(hours=1), 1, 2), (later, 1, 4)]
    assert published[1] == published[2] == [(h, 2, 1), (h + dt.timedelta(hours=1), 2, 5), (later, 1, 4)]


def test_an_honor_in_two_batches_is_stored_once(spark, scratch):
    # honors made up for the test; each batch follows a restart
    def honor(honor_id, user):
        return {"honor_id": honor_id, "kind": "hot", "user_id": user, "post_id": "p", "snapshot_date": day("2019-08-28")}

    root, stored = f"{scratch}/data", f"{scratch}/t"
    folders = set()
    for batch in ([honor("h1", None), honor("h2", "u")], [honor("h1", "v")], [honor("h3", "w")], [honor("h1", "a")], [honor("h2", None)], [honor("h2", None)]):
        table(spark, "post_honors", batch).write.mode("append").parquet(f"{root}/post_honors")
        source = jobs.stream_table(spark, root, "post_honors")
        jobs.start_honor_dedup(source, stored, f"{scratch}/c").awaitTermination()
        folders |= {str(p.relative_to(stored)) for p in (scratch / "t").glob("*/*")}
    rows = KeyedTable(spark, stored, ["honor_id"]).current().collect()
    assert sorted((r.honor_id, r.user_id, r.copies) for r in rows) == [("h1", "v", 3), ("h2", "u", 3), ("h3", "w", 1)]
    assert folders == {f"{kind}/{number}" for kind in ("marks", "rows") for number in range(4)}


def test_a_batch_delivered_again_changes_nothing(spark, scratch):
    stored = KeyedTable(spark, str(scratch / "t"), ["k"])
    for number, rows in enumerate(([("a", 1), (None, 2)], [("a", 3)])):
        stored.write_batch(spark.createDataFrame(rows, "k string, v int"), number)
    stored.write_batch(spark.createDataFrame([("a", 99)], "k string, v int"), 1)
    stored.write_batch(spark.createDataFrame([("a", 99)], "k string, v int"), 0)
    assert {tuple(r) for r in stored.current().collect()} == {("a", 3), (None, 2)}


def test_stream_rejects_mistyped_files(spark, scratch):
    import pytest
    from pyspark.sql import functions as F

    from fitledger.sources import SchemaMismatch

    rows = [{"user_id": "u", "kind": "like", "target_type": "Entry", "target_id": "p", "like_count": 1,
             "created_ts": dt.datetime(2019, 1, 1), "snapshot_date": day("2019-08-28")}]  # made up for the test
    bad = table(spark, "reactions", rows).withColumn("like_count", F.col("like_count").cast("string"))
    bad.write.parquet(f"{scratch}/data/reactions")
    with pytest.raises(SchemaMismatch):
        jobs.stream_table(spark, f"{scratch}/data", "reactions")


def test_live_scores_equal_the_report_across_restarts(spark, data_root, scratch):
    source = str(data_root / "sf0.001")
    tables = Warehouse(spark, source)
    pieces = {name: _split(tables[name], 3) for name in jobs.ACTIVITY_TABLES}
    table, checkpoint, root = f"{scratch}/table", f"{scratch}/checkpoint", f"{scratch}/data"
    folders = set()
    # The tables' rows arrive unevenly; the stream stops between arrivals and once finds nothing new.
    for arriving in ({n: p[: i % 3 + 1] for i, (n, p) in enumerate(pieces.items())}, {n: p[i % 3 + 1 :] for i, (n, p) in enumerate(pieces.items())}, {}):
        for name, new in arriving.items():
            _arrive(new, f"{root}/{name}")
        streams = {name: jobs.stream_table(spark, root, name, max_files_per_trigger=1) for name in pieces}
        jobs.start_live_scores(tables, streams, table, checkpoint).awaitTermination()
        folders |= {p.name for p in (scratch / "table" / "rows").iterdir()}
        scores = jobs.current_live_scores(spark, table)
        assert scores.count() == scores.select("user_id", "followers").distinct().count()
    expected = community.run_community_score_corrected(spark, source).select(*scores.columns).distinct()
    assert normalise(scores.collect()) == normalise(expected.collect())
    assert len(folders) <= 4
