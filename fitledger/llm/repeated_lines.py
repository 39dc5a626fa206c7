"""Remove passages that repeat anywhere in a corpus, by windows of consecutive lines.

Every run of three lines is a window.  A window that occurs more than once in the
whole corpus stays where it comes first, by document id and position; the lines
of its later occurrences are removed, overlapping occurrences as one stretch.
Only hashes and positions of windows are shuffled to find them, and a hot window's
rows are counted before the shuffle and can be split in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import split_join

WINDOW_LINES = 3


def remove_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_LINES) -> DataFrame:
    """``documents`` without the later occurrences of repeated windows, and how many lines each lost.

    Returns all columns, ``text_col`` shortened, with ``removed_lines`` added (an
    existing column of that name is replaced).  Lines end at line feeds and are
    compared exactly.  A text with fewer lines than a window, an empty or a null
    one stays as it is.  Rows with the same id and text count as one document and
    are treated alike; of rows without an id, equal texts do."""
    # The caller's columns travel in one struct, where their names can't clash with those used here.
    whole, key = F.struct("*").alias("_whole"), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("_row")
    columns = [c for c in documents.columns if c != "removed_lines"]
    documents = documents.drop("removed_lines").select(whole, key)
    original = F.col("_whole")[text_col]
    lines = documents.select("_row", F.split(original, "\n").alias("_lines"))
    lines = lines.where(F.size("_lines") >= window)
    # Two hashes of each line make a key of 128 bits.
    hashes = lines.select(
        "_row", F.transform("_lines", lambda x: F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"))).alias("_h")
    )
    last = F.size("_h") - window
    run = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(*[
        F.xxhash64(*[F.get("_h", i + k)[part] for k in range(window)]).alias(part) for part in ("a", "b")
    ]))
    windows = hashes.select("_row", F.posexplode(run).alias("_at", "_window"))
    place = F.struct("_row", "_at")
    repeated = windows.groupBy("_window").agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    later = split_join(windows, repeated.select("_window", "_first"), "_window").where(place != F.col("_first"))
    lost = F.transform(F.collect_set("_at"), lambda at: F.sequence(at, at + window - 1))
    removed = later.groupBy("_row").agg(F.array_distinct(F.flatten(lost)).alias("_removed"))
    marked = split_join(documents, removed, "_row", "left").withColumn("_lines", F.when(F.col("_removed").isNotNull(), F.split(original, "\n")))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    rest = F.array_join(F.transform(places, lambda i: F.get("_lines", i)), "\n")
    text = F.when(F.col("_removed").isNull(), original).otherwise(rest)
    kept = [(text if c == text_col else F.col("_whole")[c]).alias(c) for c in columns]
    return marked.select(*kept, F.coalesce(F.size("_removed"), F.lit(0)).alias("removed_lines"))


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later occurrences of passages of three or more lines."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "text", "removed_lines")
