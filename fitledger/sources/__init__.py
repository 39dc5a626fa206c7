"""Schema-checked table scans, snapshot selection and report writers."""

from .schemas import SCHEMAS, SNAPSHOT_TABLES
from .sinks import (
    cut_lineage,
    new_run_folder,
    shared_scratch,
    write_partition,
    write_partitions,
)
from .stored import KeyedTable, SnapshotHistory, StoredTable
from .tables import SchemaMismatch, Warehouse, check_schema, register_folder, snapshot, table_path

__all__ = [
    "SCHEMAS", "SNAPSHOT_TABLES", "KeyedTable", "SnapshotHistory", "StoredTable", "cut_lineage", "new_run_folder",
    "shared_scratch", "write_partition", "write_partitions", "SchemaMismatch", "Warehouse",
    "check_schema", "register_folder", "snapshot", "table_path",
]
