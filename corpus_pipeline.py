"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before it
kept and returns documents again; the last one returns pieces of packed sequences. ``run``
writes what each stage returns as Parquet in the session's shared folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm import queries, stages

STAGES = [
    ("toxicity", stages.without_toxic),
    ("line dedup", stages.without_repeated_lines),
    ("near duplicates", stages.without_near_duplicates),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs, store = queries.read(spark, sf_dir, "documents"), queries.table_store(spark)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
