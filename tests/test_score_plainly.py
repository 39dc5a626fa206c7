"""The community score and the reports on it, against the same rules followed row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import duckdb
import pytest

from fitledger.catalog import REPORTS
from fitledger.plans.community import FEATURE_COLUMNS
from fitledger.rules import COMMUNITY_AS_WRITTEN, COMMUNITY_CORRECTED, CommunityRules

DAY = dt.timedelta(days=1)


def rows_of(folder, name: str, snapshot: dt.date | None = None) -> list[dict]:
    where = f" WHERE snapshot_date = DATE '{snapshot}'" if snapshot else ""
    result = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet'){where}")
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def passed_in_year(ms: int, rules: CommunityRules) -> bool:
    when = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ms // 1000)
    if when.date() < rules.year.start:
        return False
    if rules.verification_bound_as_written:  # minutes stand where the month belongs
        return when.strftime("%Y-%M-%d %I:%M:%S") <= str(rules.year.end)
    return when.date() <= rules.year.end


def plain_features(folder, rules: CommunityRules) -> list[dict]:
    year, week, at = rules.year, rules.week, rules.activity_snapshot
    sent_end = year.end + DAY if rules.sent_window_end_inclusive else year.end
    user: dict[str, dict] = defaultdict(lambda: defaultdict(int))
    tags: dict[str, int] = defaultdict(int)
    for tag in rows_of(folder, "post_tags"):
        tags[tag["entity_id"]] += tag["label_id"] in rules.bad_labels
    for post in rows_of(folder, "posts"):
        own, day = user[post["author_id"]], post["post_date"]
        in_year = day is not None and year.start <= day <= year.end
        own["bad_labels"] += in_year and tags[post["post_id"]]
        if post["state"] is None or post["state"] == rules.removed_state:
            continue
        own["live"] += 1
        counted = post["unmark"] == 1
        own["week_posts"] += counted and day is not None and week.start <= day <= week.end
        own["year_posts"] += counted and in_year
        own["campaign_posts"] += counted and in_year and post["hashtag_type"] == "operation"
        received = {
            "shares_received": [post["internal_shares"], post["external_shares"]], "likes_received": [post["likes"]],
            "comments_received": [post["comments"]], "bookmarks_received": [post["favorites"]],
        }
        for name, terms in received.items():
            if rules.null_counters_as_zero:
                terms = [t or 0 for t in terms]
            own.setdefault(f"{name} known", False)
            if not in_year or None not in terms:
                own[f"{name} known"] = True
                own[name] += sum(terms) if in_year else 0
    for comment in rows_of(folder, "comments", at):
        if comment["target_type"] == "entry" and re.match("[0-9a-fA-F]{8}", comment["comment_id"]):
            when = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(comment["comment_id"][:8], 16))).date()
            user[comment["author_id"]]["comments_sent"] += year.start <= when < sent_end
    for reaction in rows_of(folder, "reactions", at):
        if reaction["created_ts"] and year.start <= reaction["created_ts"].date() < sent_end:
            kind = reaction["kind"], reaction["target_type"]
            user[reaction["user_id"]]["bookmarks_made"] += kind == ("bookmark", "entry")
            user[reaction["user_id"]]["likes_sent"] += (reaction["like_count"] or 0) if kind == ("like", "Entry") else 0
    for honor in rows_of(folder, "post_honors", at):
        own, day, when = user[honor["user_id"]], honor["honor_date"], honor["honor_ts"]
        own["hot"] += honor["kind"] == "hot" and (honor["state"] or 0) >= 0 and honor["state"] is not None and day is not None and year.start <= day <= year.end
        own["featured"] += honor["kind"] == "featured" and when is not None and year.start <= when.date() < sent_end
    for report in rows_of(folder, "reports", at):
        user[report["user_id"]]["punishments"] += report["decision"] == "punish"
    for check in rows_of(folder, "verifications", at):
        usual = check["subtype_id"] not in (None, rules.excluded_verification_subtype)
        passed = check["state"] == 20 and usual and check["passed_ms"] is not None
        user[check["user_id"]]["verifications"] += bool(passed and passed_in_year(check["passed_ms"], rules))

    found = []
    for level in rows_of(folder, "user_levels", rules.level_snapshot):
        own, followers = user[level["user_id"]], level["followers"]
        if not own["live"]:
            continue
        points = [rules.bands.base, *rules.bands.points]
        reached = sum(followers >= bound for bound in rules.bands.bounds) if followers is not None else 0
        row = {name: own[name] for name in FEATURE_COLUMNS[5:]} | {name: level[name] for name in FEATURE_COLUMNS[:4]}
        row["follower_points"] = rules.bands.null_points if followers is None else points[reached]
        row["year_posts"], row["campaign_posts"] = min(row["year_posts"], 3000), min(row["campaign_posts"], 400)
        row["likes_sent"] = min(row["likes_sent"], 253509)
        row["inactivity_penalty"] = 0 if own["week_posts"] else -10
        row |= {name: None for name in row if name.endswith("_received") and not own[f"{name} known"]}
        found.append(row)
    return found


def plain_score(f: dict, rules: CommunityRules) -> float | None:
    received = [f["shares_received"], f["likes_received"], f["comments_received"], f["bookmarks_received"]]
    if None in received:
        return None
    engagement = sum(w * x for w, x in zip((2, 1, 2, 3), received, strict=True)) + f["comments_sent"] + f["likes_sent"] + f["bookmarks_made"]
    content = 50 * f["hot"] + 300 * f["featured"] + f["year_posts"] + 5 * f["campaign_posts"]
    penalty = 10 * f["bad_labels"] + 300 * f["punishments"]
    m = rules.model
    parts = engagement / m.engagement_divisor * 40 + content / m.content_divisor * 60 - penalty / m.penalty_divisor * 60
    return 0.3 * f["follower_points"] + parts + 3.3 * f["verifications"] + f["inactivity_penalty"]


def near(rows) -> list[tuple]:
    return sorted((tuple(round(x, 7) + 0.0 if isinstance(x, float) else x for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = data_root / request.param
    written, corrected = (plain_features(folder, rules) for rules in (COMMUNITY_AS_WRITTEN, COMMUNITY_CORRECTED))
    for rules, features in ((COMMUNITY_AS_WRITTEN, written), (COMMUNITY_CORRECTED, corrected)):
        for row in features:
            row["score"] = plain_score(row, rules)
    return str(folder), written, corrected


def test_features(spark, case):
    folder, written, _ = case
    assert near(REPORTS["user_feature_table"](spark, folder).collect()) == near([f[c] for c in FEATURE_COLUMNS] for f in written)


def test_scores(spark, case):
    folder, written, corrected = case
    for name, features in (("community_score", written), ("community_score_corrected", corrected)):
        got = [(r.user_id, r.followers, r.score) for r in REPORTS[name](spark, folder).collect()]
        assert near(got) == near((f["user_id"], f["followers"], f["score"]) for f in features)
        assert got == sorted(got, key=lambda r: (r[2] is None, -(r[2] or 0), r[0], r[1] is None, -(r[1] or 0)))


def test_both_scores_side_by_side(spark, case):
    folder, written, corrected = case
    fixed = {(f["user_id"], f["followers"]): f["score"] for f in corrected}
    expected = []
    for f in written:
        new = fixed[f["user_id"], f["followers"]]
        expected.append((f["user_id"], f["followers"], f["score"], new, None if f["score"] is None else new - f["score"]))
    assert near(REPORTS["score_delta"](spark, folder).collect()) == near(expected)


def test_reports_by_level_and_band(spark, case):
    folder, written, _ = case
    levels, bands = defaultdict(list), defaultdict(list)
    for f in written:
        levels[f["level"]].append(f)
        bands[f["follower_points"]].append(f)
    expected, best = [], []
    for level, rows in levels.items():
        scores = [f["score"] for f in rows if f["score"] is not None]
        known = (sum(scores) / len(scores), min(scores), max(scores)) if scores else (None,) * 3
        expected.append((level, len(rows), len(scores), *known))
        ranked = sorted((f for f in rows if f["score"] is not None), key=lambda f: (-f["score"], f["user_id"]))
        best += [(level, i + 1, f["user_id"], f["score"]) for i, f in enumerate(ranked[:10])]
    assert near(REPORTS["score_by_level"](spark, folder).collect()) == near(expected)
    assert near(REPORTS["top_scores_per_level"](spark, folder).collect()) == near(best)
    expected = []
    for points, rows in bands.items():
        likes = [f["likes_received"] for f in rows if f["likes_received"] is not None]
        sent = [sum(f[name] for f in rows) for name in ("comments_sent", "likes_sent", "bookmarks_made")]
        expected.append((points, len(rows), sum(likes) if likes else None, *sent, sum(f["inactivity_penalty"] < 0 for f in rows)))
    assert near(REPORTS["engagement_by_follower_band"](spark, folder).collect()) == near(expected)
