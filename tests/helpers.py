"""Building small tables with the declared schemas, and comparing results."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

from fitledger.sources.schemas import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with ``name``'s declared schema; columns a row omits are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> dict[str, DataFrame]:
    names = ["posts", "user_levels", "comments", "reactions", "post_honors", "reports", "verifications", "post_tags"]
    return {name: table(spark, name, rows.get(name, [])) for name in names}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def normalise(rows) -> list[tuple]:
    def cell(x):
        if isinstance(x, float):
            return round(x, 9)
        if isinstance(x, list):
            return tuple(x)
        return x

    return sorted((tuple(cell(v) for v in row) for row in rows), key=repr)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()
