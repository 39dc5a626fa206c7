"""Column profile of all report inputs, to see before the reports run that they are there and filled."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import SCHEMAS, Warehouse, register_folder

LONG_TEXTS = {"content"}


def column_profile(rows: DataFrame, table: str, column: str) -> DataFrame:
    """One row: rows, NULLs, distinct values, and for text the values that are empty or edged by a space.

    Grouping by the value first combines repeats before the shuffle.  Long texts are
    grouped by their SHA-256 digest."""
    value = F.col(column)
    text = isinstance(rows.schema[column].dataType, T.StringType)
    padded = (value == "") | value.startswith(" ") | value.endswith(" ") if text else F.lit(None).cast("boolean")
    key = F.unhex(F.sha2(value.cast("binary"), 256)) if column in LONG_TEXTS else value
    values = rows.groupBy(key.alias("value"), padded.alias("padded")).agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    return values.agg(
        F.coalesce(F.sum("n"), zero).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), zero).alias("nulls"),
        F.count("value").alias("distinct_values"),
        (F.coalesce(F.sum(F.when(F.col("padded"), F.col("n"))), zero) if text else F.lit(None).cast("long")).alias("padded"),
    ).select(F.lit(table).alias("table_name"), F.lit(column.lower()).alias("column_name"), "rows", "nulls", "distinct_values", "padded")


def catalog_column_profile(warehouse: Warehouse) -> DataFrame:
    """The profile of every declared column of every table.

    Each column is aggregated by itself, so its scan reads that column only: all
    profiles together read every table once, and no row is copied for each column."""
    tables = {name: warehouse.table(name) for name in SCHEMAS}
    return reduce(DataFrame.unionByName, [column_profile(rows, name, c) for name, rows in tables.items() for c in rows.columns])


def run_catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of a folder's tables, registered in the session's catalog and read by name."""
    namespace = "fitledger_" + hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    return catalog_column_profile(Warehouse(spark, register_folder(spark, data_dir, namespace)))
