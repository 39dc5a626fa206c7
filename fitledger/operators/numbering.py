"""Consecutive whole numbers for keys, for algorithms that index arrays by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources import cut_lineage

BUCKETS = 1024


def dense_numbers(rows: DataFrame, key: str, number: str) -> DataFrame:
    """Distinct non-null ``key`` values with numbers from 0 without gaps.

    Keys are ranked within hash buckets, and each bucket starts where those before it
    end.  Only the buckets' sizes meet in one place, so no task sorts all keys."""
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)))
    ranked = keys.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)))
    sizes = ranked.groupBy("_bucket").agg(F.max("_rank").alias("_size"))
    before = Window.partitionBy(F.lit(0)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return ranked.join(F.broadcast(starts), "_bucket").select(key, (F.col("_start") + F.col("_rank") - 1).alias(number))


def sorted_numbers(rows: DataFrame, order: list[Column], number: str) -> DataFrame:
    """``rows`` with their place in the given order, from 1 without gaps.

    Rows are split into ranges of the order, which are numbered side by side.  The split
    is stored first, as a repeated split could place rows otherwise.  Rows that the
    order doesn't tell apart come in any order and fall in one range, so name a key last."""
    split = cut_lineage(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = starts.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    ranked = split.withColumn("_rank", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    return ranked.join(F.broadcast(starts), "_range").withColumn(number, F.col("_start") + F.col("_rank")).drop("_range", "_rank", "_start")
