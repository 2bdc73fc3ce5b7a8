"""Joins between the hire fact and its dimensions.

No side is marked for broadcast. Spark knows the bytes of the files it reads and, with adaptive
execution, the bytes that each stage has written, and broadcasts a side only while it is within
``spark.sql.autoBroadcastJoinThreshold``. A dimension that outgrows it is joined by shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_known(fact: DataFrame, fact_key: str, dimension: DataFrame, dim_key: str = "id") -> DataFrame:
    """Fact rows whose ``fact_key`` exists in the dimension (NULL keys are dropped)."""
    keys = dimension.select(F.col(dim_key).alias(fact_key))
    return fact.join(keys, fact_key, "left_semi")


def flag_known(fact: DataFrame, fact_key: str, dimension: DataFrame, flag: str,
               dim_key: str = "id") -> DataFrame:
    """Adds boolean ``flag``: True when ``fact_key`` exists in the dimension."""
    keys = (dimension.select(F.col(dim_key).alias(fact_key)).distinct()
            .withColumn(flag, F.lit(True)))
    joined = fact.join(keys, fact_key, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def attach_names(rows: DataFrame, fact_key: str, dimension: DataFrame, name_col: str,
                 alias: str | None = None, how: str = "inner") -> DataFrame:
    """Adds the dimension's ``name_col`` to rows by key; used after aggregation."""
    names = dimension.select(F.col("id").alias(fact_key), F.col(name_col).alias(alias or name_col))
    return rows.join(names, fact_key, how)
