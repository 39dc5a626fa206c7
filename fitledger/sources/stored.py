"""Tables that a job keeps up to date: keyed tables, and histories of dated full copies.

``StoredTable`` replaces a whole table without harming its readers: a few folders take
turns, and a small mark for each names the version in it.  A version counts only
once its mark is written, so a run that fails midway leaves the version before it in
place, and the number of folders stays the same however often the table changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sinks import cut_lineage, write_partition

_ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_FOLDERS = 4
_ROWS_AT_ONCE = 10_000


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None if nothing has been written there yet."""
    try:
        return read()
    except AnalysisException as exc:
        if not any(name in str(exc) for name in _ABSENT):
            raise
        return None


class StoredTable:
    """A table replaced as a whole, version by version.

    A DataFrame of one version can be read while three more are written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _versions(self) -> dict[int, int]:
        """The version in each folder that holds a complete one."""
        marks = read_if_present(lambda: self.spark.read.text(f"{self.path}/marks/*"))
        return {int(slot): int(version) for slot, version in (r[0].split() for r in marks.collect())} if marks else {}

    def latest_version(self) -> int | None:
        """The greatest complete version; None for a table without any."""
        return max(self._versions().values(), default=None)

    def current(self) -> DataFrame | None:
        """The rows of the greatest complete version."""
        versions = self._versions()
        return self.spark.read.parquet(f"{self.path}/rows/{max(versions, key=versions.get)}") if versions else None

    def replace(self, rows: DataFrame, version: int) -> DataFrame:
        """Store ``rows``, which may come from the current version, as ``version``; a later or equal one stays."""
        versions = self._versions()
        if version > max(versions.values(), default=version - 1):
            free = [number for number in range(_FOLDERS) if number not in versions]
            slot = free[0] if free else min(versions, key=versions.get)
            rows.write.mode("overwrite").parquet(f"{self.path}/rows/{slot}")
            mark = self.spark.createDataFrame([(f"{slot} {version}",)], "value string")
            mark.coalesce(1).write.mode("overwrite").text(f"{self.path}/marks/{slot}")
        return self.current()

    def merge(self, updates: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Fold ``updates`` into the current rows with ``merge`` and store the outcome as the next version."""
        current, latest = self.current(), self.latest_version()
        rows = updates if current is None else current.unionByName(updates)
        return self.replace(merge(rows), 0 if latest is None else latest + 1)


class KeyedTable(StoredTable):
    """One row for each key, brought up to date by each micro-batch of a stream.

    A batch holds the new values of its keys.  The table's version is the number of
    its last batch, so a batch that is delivered again after a stop changes nothing."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        super().__init__(spark, path)
        self.keys = keys

    def declare(self, schema: T.StructType) -> None:
        """Store an empty table if there is none, so that it can be read before the first batch."""
        self.replace(self.spark.createDataFrame([], schema), -1)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        current = self.current()
        rows = batch.withColumn("_new", F.lit(True))
        if current is not None:
            rows = rows.unionByName(current.withColumn("_new", F.lit(False)))
        values = [c for c in batch.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_new").alias("_row"))
        self.replace(newest.select(*self.keys, *[F.col("_row")[c].alias(c) for c in values]), batch_id)


class SnapshotHistory:
    """Dated full copies of a table, folded into versions of its rows.

    A version is a row's values with its number of copies (``copies``), the first
    snapshot that holds it so (``valid_from``) and the first later one that doesn't
    (``valid_to``, NULL while it lasts).  Versions that have ended are never written
    again; each new snapshot is compared with the lasting ones only."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, date_column: str = "snapshot_date"):
        self.spark = spark
        self.path = path
        self.fields = [f for f in schema.fields if f.name != date_column]
        self.columns = [f.name for f in self.fields]
        self.date_column = date_column
        self.lasting = StoredTable(spark, f"{path}/lasting")

    def snapshots(self) -> list[dt.date]:
        """The dates of all snapshots added so far."""
        added = read_if_present(lambda: self.spark.read.parquet(f"{self.path}/snapshots"))
        return sorted(r[0] for r in added.select(self.date_column).collect()) if added else []

    def add(self, rows: DataFrame, day: dt.date) -> None:
        """Add the snapshot of ``day``, which must be newer than those before; one added already changes nothing."""
        known = self.snapshots()
        if day in known:
            return
        if known and day < known[-1]:
            raise ValueError(f"snapshot {day} is older than {known[-1]}, which is already in the history")
        if self.lasting.latest_version() != day.toordinal():  # else only the last step below is missing
            self._fold(rows, day)
        write_partition(rows.agg(F.count(F.lit(1)).alias("rows")), f"{self.path}/snapshots", self.date_column, day)

    def _fold(self, rows: DataFrame, day: dt.date) -> None:
        none = F.lit(None)
        both = rows.select(*self.columns, F.lit(1).cast("long").alias("now"), none.cast("long").alias("before"), none.cast("date").alias("since"))
        old = self.lasting.current()
        if old is not None:
            both = both.unionByName(old.select(*self.columns, none.cast("long").alias("now"), F.col("copies").alias("before"), F.col("valid_from").alias("since")))
        entries = both.groupBy(*self.columns).agg(F.sum("now").alias("now"), F.max("before").alias("before"), F.max("since").alias("since"))
        entries = cut_lineage(entries)
        same = F.col("now").eqNullSafe(F.col("before"))
        ended = entries.where(~same & F.col("before").isNotNull())
        write_partition(ended.select(*self.columns, F.col("before").alias("copies"), F.col("since").alias("valid_from")), f"{self.path}/ended", "valid_to", day)
        start = F.when(same, F.col("since")).otherwise(F.lit(day)).alias("valid_from")
        self.lasting.replace(entries.where("now IS NOT NULL").select(*self.columns, F.col("now").alias("copies"), start), day.toordinal())

    def versions(self) -> DataFrame:
        """All versions: the row's columns, copies, valid_from and valid_to."""
        version = self.lasting.latest_version()
        if version is None:
            added = [("copies", T.LongType()), ("valid_from", T.DateType()), ("valid_to", T.DateType())]
            return self.spark.createDataFrame([], T.StructType([*self.fields, *[T.StructField(*a) for a in added]]))
        latest = dt.date.fromordinal(version)
        ended = self.spark.read.parquet(f"{self.path}/ended").withColumn("valid_to", F.col("valid_to").cast("date"))
        # A fold that failed midway may have left versions ended by a snapshot that isn't in yet.
        ended = ended.where(F.col("valid_to") <= F.lit(latest))
        return self.lasting.current().withColumn("valid_to", F.lit(None).cast("date")).unionByName(ended)

    def restore(self, day: dt.date) -> DataFrame:
        """The rows of one snapshot as they were added, with its date."""
        if day not in self.snapshots():
            raise ValueError(f"no snapshot of {day} in the history")
        held = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
        rows = repeat_rows(self.versions().where(held), F.col("copies"))
        return rows.select(*self.columns, F.lit(day).alias(self.date_column))


def repeat_rows(rows: DataFrame, copies: Column) -> DataFrame:
    """Each row ``copies`` times, by two short lists instead of one as long as the number of copies."""
    full = F.lit(_ROWS_AT_ONCE)
    blocks = rows.withColumn("_left", F.explode(F.sequence(copies, F.lit(1).cast("long"), -full.cast("long"))))
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("_left"), full)))).drop("_left", "_copy")
