"""Every report with reference SQL equals that SQL run by DuckDB over the same files."""

from __future__ import annotations

from pathlib import Path

import pytest

from fitledger.catalog import REPORTS

from .helpers import duckdb_rows, normalise

PACKAGE = Path(__file__).resolve().parents[1] / "fitledger"
SQL_FILES = sorted(PACKAGE.glob("*/*.sql"))


def test_every_sql_file_names_a_report():
    assert SQL_FILES
    assert [p.stem for p in SQL_FILES if p.stem not in REPORTS] == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_report_matches_reference_sql(spark, data_root, folder, sql_file):
    data = data_root / folder
    if not data.exists():
        pytest.skip(f"no {folder} folder")
    df = REPORTS[sql_file.stem](spark, str(data))
    columns, expected = duckdb_rows(str(data), sql_file.read_text())
    assert df.columns == columns
    assert normalise(df.collect()) == normalise(expected)
