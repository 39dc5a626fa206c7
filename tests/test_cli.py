"""The command line lists, saves and publishes reports."""

from __future__ import annotations

from fitledger import cli


def test_list(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    assert "community_score" in out and "session_settlement" in out


def test_save_and_publish(spark, data_root, scratch):
    data = str(data_root / "sf0.001")
    assert cli.main(["save", "course_bonus_counts", "--data", data, "--out", str(scratch / "saved")]) == 0
    assert spark.read.parquet(str(scratch / "saved")).count() > 0
    assert cli.main(["publish", "community_score", "--data", data, "--out", str(scratch / "score")]) == 0
    stored = spark.read.parquet(str(scratch / "score"))
    assert stored.where("week_end = date'2019-08-25'").count() == stored.count() > 0
