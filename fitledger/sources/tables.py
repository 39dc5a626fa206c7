"""Schema-checked scans of the warehouse tables.

``Warehouse`` binds a Spark session to a folder holding one Parquet dataset per
table (``<name>.parquet`` or ``<name>/``), or to a namespace of the session's
catalog (``catalog:<namespace>``), whose tables have these names.  Every report
takes either.  Scans select declared columns only, so column pruning applies, and ``snapshot`` filters on a literal
``snapshot_date`` so the scan prunes partitions (or row groups) of other snapshots.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS, SNAPSHOT_TABLES, schema_errors


CATALOG = "catalog:"


class SchemaMismatch(ValueError):
    """A table is missing, lacks a declared column or holds it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a ``.parquet`` file or folder, else a folder."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """``df`` restricted to the declared columns of ``name``; raises ``SchemaMismatch`` otherwise."""
    errors = schema_errors(name, df.schema)
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return df.select(*[f.name for f in SCHEMAS[name].fields])


def read_checked(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read table ``name`` at ``path`` after checking its files' schema against the declared one.

    The check is made on every read: a column that has vanished since an earlier
    read must fail, not read as NULL."""
    return check_schema(name, spark.read.parquet(path))


def read_catalog_table(spark: SparkSession, name: str, namespace: str) -> DataFrame:
    """Table ``name`` of a catalog namespace, checked against the declared schema."""
    if not spark.catalog.tableExists(f"{namespace}.{name}"):
        raise SchemaMismatch(f"{name}: no such table in {namespace}")
    spark.catalog.refreshTable(f"{namespace}.{name}")
    return check_schema(name, spark.table(f"{namespace}.{name}"))


def register_folder(spark: SparkSession, root: str, namespace: str) -> str:
    """Make the tables of a folder known to the catalog under ``namespace`` and return the location to read them by.

    The tables stay where they are; those that the namespace has already are left alone."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name in SCHEMAS:
        if not spark.catalog.tableExists(f"{namespace}.{name}"):
            spark.catalog.createTable(f"{namespace}.{name}", path=table_path(root, name), source="parquet")
    return CATALOG + namespace


class Warehouse:
    """Reads the report inputs from one folder or catalog namespace, checking each schema once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._checked: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name}")
        if name not in self._checked:
            if self.root.startswith(CATALOG):
                self._checked[name] = read_catalog_table(self.spark, name, self.root.removeprefix(CATALOG))
            else:
                self._checked[name] = read_checked(self.spark, name, table_path(self.root, name))
        return self._checked[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def snapshot(self, name: str, day: dt.date) -> DataFrame:
        """One dated copy of a snapshot table; an absent snapshot yields no rows."""
        if name not in SNAPSHOT_TABLES:
            raise ValueError(f"{name} is not a dated snapshot table")
        return snapshot(self.table(name), day)


def snapshot(df: DataFrame, day: dt.date) -> DataFrame:
    """Rows of one ``snapshot_date``; a literal filter that prunes partitions."""
    return df.where(F.col("snapshot_date") == F.lit(day))


def date_lit(day: dt.date) -> Column:
    """A date literal."""
    return F.lit(day)
