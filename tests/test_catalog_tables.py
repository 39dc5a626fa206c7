"""Reports read catalog tables as they read a folder, and name what is missing."""

from __future__ import annotations

import pytest

from fitledger.plans import community, profile, settlement
from fitledger.sources import SCHEMAS, SchemaMismatch, Warehouse, register_folder

from .helpers import duckdb_rows, normalise, table


@pytest.fixture(scope="module")
def namespace(spark, data_root):
    return register_folder(spark, str(data_root / "sf0.001"), "fitness_by_name")


@pytest.mark.parametrize(
    "report", [settlement.run_session_settlement, settlement.run_course_bonus_counts, community.run_community_score]
)
def test_reports_run_on_catalog_tables(spark, data_root, namespace, report):
    expected = report(spark, str(data_root / "sf0.001"))
    assert normalise(report(spark, namespace).collect()) == normalise(expected.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_counts_every_column(spark, data_root, folder):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile.run_catalog_column_profile(spark, str(data_root / folder)).collect()}
    assert set(got) == {(name, f.name) for name, schema in SCHEMAS.items() for f in schema}
    for name, schema in SCHEMAS.items():
        parts = []
        for f in schema:
            padded = f"count(*) FILTER ({f.name} = '' OR {f.name} LIKE ' %' OR {f.name} LIKE '% ')"
            padded = padded if f.dataType.simpleString() == "string" else "NULL"
            parts.append(f"SELECT '{f.name}', count(*), count(*) - count({f.name}), count(DISTINCT {f.name}), {padded} FROM {name}")
        for column, *expected in duckdb_rows(str(data_root / folder), " UNION ALL ".join(parts))[1]:
            assert got[name, column] == tuple(expected), (name, column)


def test_missing_and_mistyped_inputs_are_named(spark, scratch):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS half_filled")
    names = {"coaches": "CREATE TABLE half_filled.coaches (coach_id INT) USING parquet"}
    for name, statement in names.items():
        spark.sql(f"DROP TABLE IF EXISTS half_filled.{name}")
        spark.sql(statement + f" LOCATION '{scratch}/{name}'")
    warehouse = Warehouse(spark, "catalog:half_filled")
    with pytest.raises(SchemaMismatch, match="courses: no such table"):
        warehouse.table("courses")
    with pytest.raises(SchemaMismatch, match=r"coaches.coach_id: expected string, found int; coaches.nickname: missing"):
        warehouse.table("coaches")


def test_empty_tables_have_zeros(spark):
    rows = table(spark, "courses", [])
    assert tuple(profile.column_profile(rows, "courses", "course_id").first()) == ("courses", "course_id", 0, 0, 0, 0)
    coaches = table(spark, "coaches", [])
    assert tuple(profile.column_profile(coaches, "coaches", "updated_ts").first())[2:] == (0, 0, 0, None)
