"""Writers for report outputs, and the shared folder for intermediate tables.

* ``write_partition`` / ``write_partitions`` replace whole partitions of a
  Parquet table, so rerunning a report for the same period replaces its rows,
  also by none, and leaves other periods untouched.
* ``shared_scratch`` returns the session's shared checkpoint folder, the only
  place the library writes intermediate data.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_scratch(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            return existing
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    return os.path.join(shared_scratch(spark), "fitledger", purpose, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back, so later
    stages and retries after a lost executor start from there instead of from the sources.

    Unlike ``DataFrame.checkpoint`` this computes ``df`` once, not twice."""
    path = new_run_folder(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partition(df: DataFrame, path: str, column: str, value: dt.date | int) -> None:
    """Write ``df`` as the partition ``column=value`` of the table at ``path``, replacing it also by no rows."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Store ``df`` as the whole table at ``path``, partitioned by the date ``column``.

    Partitions that ``df`` has no rows for are emptied.  Rows are not gathered per
    partition value first: a period holding most of the rows is still written by
    many tasks in parallel."""
    df = cut_lineage(df)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    try:
        stored = df.sparkSession.read.parquet(path).select(column)
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return  # neither new nor older partitions
    for row in stored.distinct().join(df.select(column).distinct(), column, "left_anti").collect():
        write_partition(df.limit(0), path, column, row[0])


def null_safe_join_condition(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality of ``columns`` between two frames with NULL equal to NULL."""
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
