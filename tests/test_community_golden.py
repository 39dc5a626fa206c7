"""Hand-derived community scores for three users, as written and corrected.

u1 has one qualifying row in every sent-engagement, honor, report and
verification source and two bad labels; u2 has NULL followers, an old post and
a huge like count; u3's only post has a NULL like counter; u4's only post is
removed and u5 has no level row.  All users, posts and ids are made up for the test.
"""

from __future__ import annotations

import pytest

from fitledger.plans import community
from fitledger.rules import COMMUNITY_AS_WRITTEN, COMMUNITY_CORRECTED

from .helpers import day, tables, ts

NEW_YEAR = "2019-01-01 00:00:00"
NEW_YEAR_ID = "5c2aad80" + "0" * 16  # made up for the test: an id created at NEW_YEAR
SNAP = day("2019-08-28")


def _post(pid, author, date, hashtag, shares, likes, comments, favorites, state):
    return {"post_id": pid, "author_id": author, "post_date": day(date), "unmark": 1, "hashtag_type": hashtag,
            "internal_shares": shares[0], "external_shares": shares[1], "likes": likes, "comments": comments,
            "favorites": favorites, "state": state, "content": "made-up text"}


@pytest.fixture()
def inputs(spark):
    return tables(
        spark,
        posts=[
            _post("p1", "u1", "2019-08-25", "operation", (2, 1), 15, 3, 2, 0),
            _post("p2", "u1", "2018-08-26", None, (1, 1), 5, 1, 0, 0),
            _post("p3", "u2", "2018-08-25", None, (9, 9), 9, 9, 9, 0),
            _post("p4", "u3", "2019-08-20", None, (0, 0), None, 0, 0, 0),
            _post("p5", "u4", "2019-08-20", None, (0, 0), 0, 0, 0, -20),
            _post("p6", "u5", "2019-08-20", None, (0, 0), 0, 0, 0, 0),
        ],
        user_levels=[
            {"user_id": u, "user_name": u.upper(), "level": 1, "followers": f, "snapshot_date": day("2019-08-19")}
            for u, f in [("u1", 500), ("u2", None), ("u3", 0), ("u4", 0)]
        ],
        comments=[{"comment_id": NEW_YEAR_ID, "author_id": "u1", "target_type": "entry", "target_id": "p9",
                   "snapshot_date": SNAP}],
        reactions=[
            {"user_id": "u1", "kind": "bookmark", "target_type": "entry", "target_id": "p9",
             "created_ts": ts(NEW_YEAR), "snapshot_date": SNAP},
            {"user_id": "u1", "kind": "like", "target_type": "Entry", "target_id": "p9", "like_count": 8,
             "created_ts": ts(NEW_YEAR), "snapshot_date": SNAP},
            {"user_id": "u2", "kind": "like", "target_type": "Entry", "target_id": "p9", "like_count": 300000,
             "created_ts": ts(NEW_YEAR), "snapshot_date": SNAP},
        ],
        post_honors=[
            {"honor_id": "h1", "kind": "hot", "user_id": "u1", "post_id": "p1", "state": 0,
             "honor_date": day("2019-01-01"), "snapshot_date": SNAP},
            {"honor_id": "h2", "kind": "featured", "user_id": "u1", "post_id": "p1", "honor_ts": ts(NEW_YEAR),
             "snapshot_date": SNAP},
        ],
        reports=[{"report_id": "x1", "user_id": "u1", "decision": "punish", "snapshot_date": SNAP}],
        verifications=[{"verification_id": "v1", "user_id": "u1", "state": 20, "passed_ms": 1546300800000,
                        "subtype_id": "S1", "snapshot_date": SNAP}],
        post_tags=[{"entity_id": "p1", "entity_type": "entry", "label_id": 37, "tagged_ts": ts(NEW_YEAR)},
                   {"entity_id": "p1", "entity_type": "entry", "label_id": 59, "tagged_ts": ts(NEW_YEAR)}],
    )


def test_scores_as_written(inputs):
    rows = community.community_score(inputs, COMMUNITY_AS_WRITTEN).collect()
    assert [r.user_id for r in rows] == ["u2", "u1", "u3"]
    scores = {r.user_id: r.score for r in rows}
    assert scores["u2"] == pytest.approx(23.444572545, abs=1e-8)
    assert scores["u1"] == pytest.approx(6.261597408, abs=1e-8)
    assert scores["u3"] is None
    u1 = next(r for r in rows if r.user_id == "u1")
    assert (u1.year_posts, u1.campaign_posts, u1.shares_received, u1.likes_received) == (2, 1, 5, 20)
    assert (u1.comments_sent, u1.bookmarks_made, u1.likes_sent, u1.hot, u1.featured) == (1, 1, 8, 1, 1)
    assert (u1.punishments, u1.verifications, u1.bad_labels, u1.inactivity_penalty) == (1, 1, 2, 0)


def test_scores_corrected(inputs):
    rows = community.community_score(inputs, COMMUNITY_CORRECTED).collect()
    assert [r.user_id for r in rows] == ["u1", "u3", "u2"]
    scores = {r.user_id: r.score for r in rows}
    assert scores["u1"] == pytest.approx(6.261597408, abs=1e-8)
    assert scores["u3"] == pytest.approx(0.301380580, abs=1e-8)
    assert scores["u2"] == pytest.approx(-6.255427455, abs=1e-8)


def test_components_add_up_to_the_score(inputs):
    for r in community.community_score(inputs, COMMUNITY_CORRECTED).collect():
        parts = r.follower_score + r.engagement_score + r.penalty_score + r.content_score + r.verify_score
        assert parts + r.inactivity_penalty == pytest.approx(r.score, abs=1e-12)


def test_caps(spark, inputs):
    from .helpers import tables as build
    posts = [_post(f"q{i}", "u1", "2019-01-02", "operation", (0, 0), 0, 0, 0, 0) for i in range(3001)]
    big = build(spark, posts=posts, user_levels=[{"user_id": "u1", "followers": 1, "snapshot_date": day("2019-08-19")}],
                reactions=[{"user_id": "u1", "kind": "like", "target_type": "Entry", "target_id": "p", "like_count": 253510,
                            "created_ts": ts(NEW_YEAR), "snapshot_date": SNAP}])
    row = community.user_feature_table(big).first()
    assert (row.year_posts, row.campaign_posts, row.likes_sent) == (3000, 400, 253509)
