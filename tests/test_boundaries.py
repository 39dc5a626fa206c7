"""Edges of bands, caps, windows and time codes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fitledger.functions import band_points, cap, id_time, ms_to_time, pay_period_end, week_start, zero_fill_and_cap
from fitledger.plans import community
from fitledger.rules import COMMUNITY_AS_WRITTEN, COMMUNITY_CORRECTED

from .helpers import day, tables


@pytest.mark.parametrize(
    "followers,points",
    [(0, 1), (499, 1), (500, 10), (999, 10), (1000, 20), (4999, 20), (5000, 30), (9999, 30), (10000, 50),
     (49999, 50), (50000, 60), (100000, 70), (250000, 80), (500000, 90), (999999, 90), (1000000, 100),
     (50000000, 100), (None, 100)],
)
def test_follower_bands(spark, followers, points):
    df = spark.createDataFrame([(followers,)], "f long")
    assert df.select(band_points(F.col("f"), COMMUNITY_AS_WRITTEN.bands)).first()[0] == points
    expected_corrected = 1 if followers is None else points
    assert df.select(band_points(F.col("f"), COMMUNITY_CORRECTED.bands)).first()[0] == expected_corrected


def test_caps_keep_or_fill_nulls(spark):
    df = spark.createDataFrame([(3001,), (3000,), (None,)], "v long")
    assert [r[0] for r in df.select(cap(F.col("v"), 3000)).collect()] == [3000, 3000, None]
    assert [r[0] for r in df.select(zero_fill_and_cap(F.col("v"), 3000)).collect()] == [3000, 3000, 0]


@pytest.mark.parametrize(
    "comment_id,expected",
    [
        ("5b81ed80" + "0" * 16, dt.datetime(2018, 8, 26)),
        ("5D627840" + "a" * 16, dt.datetime(2019, 8, 25, 12)),
        ("80000000" + "0" * 16, dt.datetime(2038, 1, 19, 3, 14, 8)),
        ("ffffffff", dt.datetime(2106, 2, 7, 6, 28, 15)),
        ("5b81ed8", None),
        ("5b81ed8g" + "0" * 16, None),
        ("c1234567890", dt.datetime(2072, 9, 5, 15, 16, 55)),  # first 8 characters happen to be hex
        ("c12x4567890", None),
        (None, None),
    ],
)
def test_id_times(spark, comment_id, expected):
    # ids made up for the test, including malformed ones
    df = spark.createDataFrame([(comment_id,)], "id string")
    assert df.select(id_time(F.col("id"))).first()[0] == expected


def test_time_codes_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([("5b81ed80" + "0" * 16, 1546300800999)], "id string, ms long")
    before = df.select(id_time(F.col("id")), ms_to_time(F.col("ms"))).first()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        after = df.select(id_time(F.col("id")), ms_to_time(F.col("ms"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == (dt.datetime(2018, 8, 26), dt.datetime(2019, 1, 1))


@pytest.mark.parametrize(
    "d,end",
    [("2019-06-26", "2019-07-25"), ("2019-07-25", "2019-07-25"), ("2019-07-26", "2019-08-25"),
     ("2019-12-26", "2020-01-25"), ("2019-01-01", "2019-01-25")],
)
def test_pay_period_end(spark, d, end):
    df = spark.createDataFrame([(day(d),)], "d date")
    assert df.select(pay_period_end(F.col("d"))).first()[0] == day(end)


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame([(day("2019-08-25"),), (day("2019-08-19"),)], "d date")
    assert [r[0] for r in df.select(week_start(F.col("d"))).collect()] == [day("2019-08-19")] * 2


def _comments(spark, ids):
    # comment ids made up for the test
    rows = [{"comment_id": i, "author_id": "u", "target_type": "entry", "snapshot_date": day("2019-08-28")} for i in ids]
    return tables(spark, comments=rows)


def test_comment_window_loses_the_last_day_as_written(spark):
    t = _comments(spark, ["5b81ed80" + "0" * 16, "5d627840" + "0" * 16, "5d632100" + "0" * 16])
    written = community.comments_sent_source(t["comments"], COMMUNITY_AS_WRITTEN).aggregate("user_id").first()
    corrected = community.comments_sent_source(t["comments"], COMMUNITY_CORRECTED).aggregate("user_id").first()
    assert (written.comments_sent, corrected.comments_sent) == (1, 2)


@pytest.mark.parametrize(
    "ms,written,corrected",
    [(1543622400000, True, True), (1552213800000, False, True), (1566900300000, True, False),
     (1535241599000, False, False), (1500000000000, False, False)],
)
def test_verification_window(spark, ms, written, corrected):
    rows = [{"verification_id": "v", "user_id": "u", "state": 20, "passed_ms": ms, "subtype_id": "S",
             "snapshot_date": day("2019-08-28")}]
    t = tables(spark, verifications=rows)
    for rules, expected in ((COMMUNITY_AS_WRITTEN, written), (COMMUNITY_CORRECTED, corrected)):
        got = community.verification_source(t["verifications"], rules).aggregate("user_id").count()
        assert got == (1 if expected else 0)


def test_null_subtype_and_excluded_subtype_are_out(spark):
    rows = [{"verification_id": f"v{i}", "user_id": "u", "state": 20, "passed_ms": 1546300800000, "subtype_id": s,
             "snapshot_date": day("2019-08-28")} for i, s in enumerate([None, "5c8f3a107b92000000000005", "S"])]
    t = tables(spark, verifications=rows)
    assert community.verification_source(t["verifications"]).aggregate("user_id").first().verifications == 1


def test_labels_388_and_389_count_only_when_corrected(spark):
    t = tables(
        spark,
        posts=[{"post_id": "p", "author_id": "u", "post_date": day("2019-01-01"), "state": -20}],
        post_tags=[{"entity_id": "p", "entity_type": "entry", "label_id": x, "tagged_ts": dt.datetime(2019, 1, 1)}
                   for x in (388, 389, 37)],
    )
    written = community.bad_label_source(t["posts"], t["post_tags"], COMMUNITY_AS_WRITTEN).aggregate("user_id").first()
    corrected = community.bad_label_source(t["posts"], t["post_tags"], COMMUNITY_CORRECTED).aggregate("user_id").first()
    assert (written.bad_labels, corrected.bad_labels) == (1, 3)


def test_exact_text_of_reaction_types(spark):
    rows = [
        {"user_id": "u", "kind": "like", "target_type": "entry", "target_id": "p", "like_count": 5,
         "created_ts": dt.datetime(2019, 1, 1), "snapshot_date": day("2019-08-28")},
        {"user_id": "u", "kind": "bookmark", "target_type": "Entry", "target_id": "p",
         "created_ts": dt.datetime(2019, 1, 1), "snapshot_date": day("2019-08-28")},
    ]
    t = tables(spark, reactions=rows)
    assert community.likes_sent_source(t["reactions"]).aggregate("user_id").count() == 0
    assert community.bookmarks_made_source(t["reactions"]).aggregate("user_id").count() == 0


def test_null_share_discards_the_other_share_as_written(spark):
    base = {"author_id": "u", "post_date": day("2019-01-01"), "unmark": 1, "state": 0}
    posts = [dict(base, post_id="a", internal_shares=None, external_shares=5),
             dict(base, post_id="b", internal_shares=1, external_shares=1)]
    t = tables(spark, posts=posts)
    assert community.post_activity_source(t["posts"], COMMUNITY_AS_WRITTEN).aggregate("user_id").first().shares_received == 2
    assert community.post_activity_source(t["posts"], COMMUNITY_CORRECTED).aggregate("user_id").first().shares_received == 7
