"""Learned reports checked on held-out data or against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitledger.plans import models
from fitledger.plans.community import load_tables
from fitledger.rules import COMMUNITY_AS_WRITTEN

from .helpers import day, table, tables, ts


def test_every_user_is_in_the_nearest_segment(spark, data_root):
    from fitledger.plans.community import run_user_feature_table

    features = run_user_feature_table(spark, str(data_root / "sf0.001"))
    out = {r.user_id: r for r in models.user_engagement_clusters(features, k=3).collect()}
    rows = {r.user_id: [max(r[c] or 0, 0) for c in models.MODEL_FEATURES] for r in features.collect()}
    assert out.keys() == rows.keys()
    x = np.log1p(np.array(list(rows.values()), dtype=float))
    spread = x.std(axis=0, ddof=1)
    x = (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1)
    segment = np.array([out[u].segment for u in rows])
    centres = np.stack([x[segment == k].mean(axis=0) for k in range(3)])
    distances = np.linalg.norm(x[:, None] - centres, axis=2)
    own = distances[np.arange(len(x)), segment]
    assert np.allclose(own, distances.min(axis=1), atol=1e-3)
    assert np.allclose(own, [out[u].distance for u in rows], atol=1e-3)


def test_absence_risk_learns_a_late_coach(spark):
    # sessions made up for the test: coach "late" is late on most past classes, "fine" never
    rng = np.random.default_rng(5)
    sessions, assignments = [], []
    start = dt.datetime(2019, 6, 3, 9)
    for i in range(400):
        coach = "late" if i % 2 else "fine"
        when = start + dt.timedelta(days=int(rng.integers(0, 60)), hours=int(rng.integers(0, 10)))
        status = 0 if i >= 360 else 2
        abnormal = "late" if status == 2 and coach == "late" and rng.random() < 0.8 else None
        sessions.append({"session_id": f"s{i}", "venue": f"G{i % 3}", "course_id": "K", "start_ts": when,
                         "status": status, "abnormal_type": abnormal, "updated_ts": when})
        assignments.append({"relation_id": f"r{i}", "session_id": f"s{i}", "coach_id": coach, "start_ts": when,
                            "snapshot_date": day("2019-07-24")})
    # an older snapshot that gives every class to another coach has no part
    assignments += [a | {"coach_id": "other", "snapshot_date": day("2019-07-23")} for a in assignments]
    roster = [{"coach_id": c, "occupation_type": "full", "updated_ts": start} for c in ("late", "fine")]
    risk = models.absence_risk_model(
        table(spark, "assignments", assignments), table(spark, "sessions", sessions), table(spark, "coaches", roster)
    )
    by_coach = {}
    for r in risk.collect():
        by_coach.setdefault(r.coach_id, []).append(r.risk)
    assert len(by_coach["late"]) + len(by_coach["fine"]) == 40
    assert min(by_coach["late"]) > max(by_coach["fine"])


def test_refitted_shares_are_the_intended_ones(spark, data_root):
    from fitledger.plans.community import run_user_feature_table, score_numerators

    features = run_user_feature_table(spark, str(data_root / "sf0.01"))
    refit = {r.component: r for r in models.score_weight_refit(features).collect()}
    values = {"follower": F.col("follower_points"), **score_numerators(), "verification": F.col("verifications")}
    means = features.agg(*[F.avg(v).alias(k) for k, v in values.items()]).first().asDict()
    assert refit.keys() == means.keys()
    for kind in ("as_written", "refit"):
        sizes = {k: means[k] / r[f"divisor_{kind}"] * r[f"weight_{kind}"] for k, r in refit.items()}
        shares = {k: v / sum(sizes.values()) for k, v in sizes.items()}
        want = {k: r.share_as_written if kind == "as_written" else r.intended_share for k, r in refit.items()}
        assert shares == pytest.approx(want)
    assert {r.weight_refit for r in models.score_weight_refit(features.where("false")).collect()} == {
        r.weight_as_written for r in refit.values()
    }


def test_punishment_risk_learns_from_labels_before_the_cutoff(spark):
    # users made up for the test: labelled ones are punished later, except the last ten of all
    rules, cutoff = COMMUNITY_AS_WRITTEN, day("2019-02-26")
    users = [f"u{i:02}" for i in range(60)]
    labelled = users[::2]
    report = {"decision": rules.punish_decision, "snapshot_date": rules.activity_snapshot}
    made = tables(
        spark,
        posts=[{"post_id": f"p{u}", "author_id": u, "post_date": day("2019-01-10"), "unmark": 1, "state": 0} for u in users],
        user_levels=[{"user_id": u, "followers": None if u == "u01" else 5, "snapshot_date": rules.level_snapshot} for u in users],
        post_tags=[{"entity_id": f"p{u}", "label_id": 37, "tagged_ts": ts("2019-01-11")} for u in labelled]
        + [{"entity_id": "pu03", "label_id": 37, "tagged_ts": ts("2019-03-01")}],
        reports=[report | {"user_id": u, "created_ts": ts("2019-04-01")} for u in labelled if u < "u50"]
        + [report | {"user_id": "u01", "created_ts": ts("2019-01-01")}],
    )
    before = {r.user_id: r.bad_labels for r in models.features_before(made, rules, cutoff).collect()}
    assert before == {u: int(u in labelled) for u in users}
    risk = {r.user_id: r for r in models.punishment_risk_model(made, rules, cutoff).collect()}
    assert risk.keys() == set(users) and risk["u01"].prior_punishments == 1
    held_out = users[50:]
    assert min(risk[u].risk for u in held_out if u in labelled) > max(risk[u].risk for u in held_out if u not in labelled)


def test_punishment_risk_reads_a_stored_warehouse(spark, scratch):
    # two users made up for the test, one with a label from after the cutoff
    rules, users = COMMUNITY_AS_WRITTEN, ["early", "late"]
    made = tables(
        spark,
        posts=[{"post_id": f"p{u}", "author_id": u, "post_date": day("2019-01-10"), "unmark": 1, "state": 0} for u in users],
        user_levels=[{"user_id": u, "followers": 5, "snapshot_date": rules.level_snapshot} for u in users],
        post_tags=[{"entity_id": f"p{u}", "label_id": 37, "tagged_ts": ts(t)} for u, t in zip(users, ("2019-01-11", "2019-03-01"))],
        reports=[{"user_id": "early", "decision": rules.punish_decision, "snapshot_date": rules.activity_snapshot, "created_ts": ts("2019-04-01")}],
    )
    for name, df in made.items():
        df.write.parquet(str(scratch / name))
    before = models.features_before(load_tables(spark, str(scratch)), rules, day("2019-02-26"))
    assert {r.user_id: r.bad_labels for r in before.collect()} == {"early": 1, "late": 0}
    assert {r.user_id for r in models.run_punishment_risk_model(spark, str(scratch)).collect()} == set(users)
