"""Declared schemas of the warehouse tables the reports read.

Each table is read with its declared columns; a missing column or a column of
another type is rejected before any report runs.  Tables marked as snapshots
hold one full copy per ``snapshot_date`` and must be read one snapshot at a time.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "assignments": _schema(
        ("relation_id", S), ("session_id", S), ("coach_id", S), ("start_ts", TS), ("snapshot_date", D)
    ),
    "sessions": _schema(
        ("session_id", S), ("course_id", S), ("venue", S), ("start_ts", TS), ("status", I),
        ("abnormal_type", S), ("updated_ts", TS),
    ),
    "coaches": _schema(
        ("coach_id", S), ("nickname", S), ("name", S), ("occupation_type", S), ("region", S),
        ("employee_id", S), ("status", S), ("updated_ts", TS),
    ),
    "courses": _schema(("course_id", S), ("course_name", S)),
    "posts": _schema(
        ("post_id", S), ("author_id", S), ("post_date", D), ("unmark", I), ("hashtag_type", S),
        ("internal_shares", L), ("external_shares", L), ("likes", L), ("comments", L), ("favorites", L),
        ("state", I), ("content", S),
    ),
    "user_levels": _schema(
        ("user_id", S), ("user_name", S), ("level", I), ("followers", L), ("snapshot_date", D)
    ),
    "comments": _schema(
        ("comment_id", S), ("author_id", S), ("target_type", S), ("target_id", S), ("content", S),
        ("snapshot_date", D),
    ),
    "reactions": _schema(
        ("user_id", S), ("kind", S), ("target_type", S), ("target_id", S), ("like_count", L),
        ("created_ts", TS), ("snapshot_date", D),
    ),
    "post_honors": _schema(
        ("honor_id", S), ("kind", S), ("user_id", S), ("post_id", S), ("state", I), ("honor_date", D),
        ("honor_ts", TS), ("snapshot_date", D),
    ),
    "reports": _schema(
        ("report_id", S), ("user_id", S), ("reporter_id", S), ("decision", S), ("reason", S),
        ("created_ts", TS), ("snapshot_date", D),
    ),
    "verifications": _schema(
        ("verification_id", S), ("user_id", S), ("state", I), ("passed_ms", L), ("subtype_id", S),
        ("snapshot_date", D),
    ),
    "post_tags": _schema(("entity_id", S), ("entity_type", S), ("label_id", I), ("tagged_ts", TS)),
}

# Tables holding one full copy per snapshot_date.
SNAPSHOT_TABLES: tuple[str, ...] = (
    "assignments", "user_levels", "comments", "reactions", "post_honors", "reports", "verifications",
)


def schema_errors(name: str, actual: T.StructType) -> list[str]:
    """Differences between a table's declared schema and ``actual``; empty when it conforms."""
    declared = SCHEMAS[name]
    found = {f.name.lower(): f.dataType for f in actual.fields}
    errors = []
    for f in declared.fields:
        got = found.get(f.name.lower())
        if got is None:
            errors.append(f"{name}.{f.name}: missing")
        elif got != f.dataType:
            errors.append(f"{name}.{f.name}: expected {f.dataType.simpleString()}, found {got.simpleString()}")
    return errors
