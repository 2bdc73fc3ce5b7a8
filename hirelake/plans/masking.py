"""Copies of hires in which nobody can be recognised by id or name.

Replacements depend on a secret alone, so equal values stay equal across tables and copies, and
joins, counts and loads give the same results. Ids are replaced by a Feistel network over their 64
bits, which never gives two ids the same replacement; names by a keyed digest. The key is part of
the query, so keep the plans and event logs of a masking run as safe as the secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import is_missing
from hirelake.model import HIRES

ROUNDS = 6
LOW_HALF = 0xFFFFFFFF


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat(F.lit(key), *parts).cast("binary"), 256)


def masked_id(column: Column, secret: str) -> Column:
    """A replacement for every id but 0 and NULL; none becomes 0."""
    key = hashlib.sha256(f"id:{secret}".encode()).hexdigest()

    def swap(halves: Column, step: Column) -> Column:
        noise = F.conv(F.left(_digest(key, step, F.lit(":"), halves["low"].cast("string")), F.lit(8)), 16, 10).cast("bigint")
        return F.struct(halves["low"].alias("high"), halves["high"].bitwiseXOR(noise).alias("low"))

    def permuted(value: Column) -> Column:
        halves = F.struct(F.shiftrightunsigned(value, 32).alias("high"), value.bitwiseAND(F.lit(LOW_HALF)).alias("low"))
        return F.aggregate(F.array(*[F.lit(str(i)) for i in range(ROUNDS)]), halves, swap,
                           lambda end: F.shiftleft(end["high"], 32).bitwiseOR(end["low"]))

    # 0 keeps its place, so the id that would become 0 takes the replacement that 0 leaves free.
    free = permuted(F.lit(0).cast("bigint"))
    return F.when(column == 0, column).when(column.isNotNull(), F.coalesce(F.nullif(permuted(column), F.lit(0)), free))


def masked_name(column: Column, secret: str) -> Column:
    """A replacement for every name; NULL and blank names stay."""
    key = hashlib.sha256(f"name:{secret}".encode()).hexdigest()
    return F.when(is_missing(column, HIRES.dtype("name")), column).otherwise(F.left(_digest(key, column), F.lit(40)))


def masked_hires(hires: DataFrame, secret: str) -> DataFrame:
    """``hires`` with ``id`` and ``name`` replaced; all other columns stay."""
    return hires.withColumns({"id": masked_id(F.col("id"), secret), "name": masked_name(F.col("name"), secret)})
