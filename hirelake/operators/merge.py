"""Upserts expressed as joins, since Parquet tables have neither MERGE nor UPDATE.

A staged load may hold several valid rows for one key. They collapse to one row: the
greatest tuple of the non-key columns, NULLs lowest, text by code point. Across loads
the latest load wins, so applying loads 1..n in order equals, for every key, taking the
row of its latest load; the whole sequence is one aggregation and one anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.model import TableSpec

_PICK = "_hl_pick"


def collapse_per_key(rows: DataFrame, spec: TableSpec, order_first: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the greatest ``(order_first..., non-key columns)`` tuple.

    With ``order_first=("batch_id",)`` this gives each key's row from its latest load.
    ``max`` over a struct is combinable, so the map side keeps one row per key and a
    key holding many rows does not overload a task.
    """
    fields = list(order_first) + spec.value_columns
    picked = rows.groupBy(spec.key).agg(F.max(F.struct(*fields)).alias(_PICK))
    return picked.select(spec.key, *[F.col(f"{_PICK}.{c}").alias(c) for c in fields])


def insert_new(target: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Changed rows whose key the target does not hold yet. Spark can't split a hot key on the
    right side of an anti join, so each stored key occurs there once."""
    return changes.join(target.select(spec.key).distinct(), spec.key, "left_anti")


def update_matched(target: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows whose key has a change, old values as ``old_*`` beside ``new_*``."""
    old = target.select(spec.key, *[F.col(c).alias(f"old_{c}") for c in spec.value_columns])
    new = changes.select(spec.key, *[F.col(c).alias(f"new_{c}") for c in spec.value_columns])
    joined = old.join(new, spec.key, "inner")
    changed = None
    for c in spec.value_columns:
        differs = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        changed = differs if changed is None else (changed | differs)
    return joined.withColumn("changed", changed)


def upsert(target: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows whose key has no change, unchanged and with repeats, plus exactly one
    row per changed key. Nothing else is deleted; ``changes`` holds one row per key.

    When the changed keys are few enough for Spark to broadcast them, the stored rows are
    filtered where they lie; otherwise both sides shuffle on the key."""
    kept = target.join(changes.select(spec.key), spec.key, "left_anti")
    return kept.unionByName(changes.select(*spec.columns))
