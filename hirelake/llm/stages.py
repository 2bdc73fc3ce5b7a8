"""Stages of the corpus pipeline. Each keeps the columns of its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import line_dedup, packing, queries, shingle_join, toxicity


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is in ``kept``; documents without an id stay."""
    ids = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not likely toxic."""
    labels = queries.read(spark, sf_dir, "labels")
    scores = toxicity.score(spark, docs, labels, queries.checkpointer(spark))
    return _only(docs, scores.where("predicted = 0"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones."""
    cleaned = line_dedup.without_repeated_lines(docs, queries.table_store(spark))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    queries.send_code(spark)
    groups = shingle_join.near_duplicates(spark, docs, queries.table_store(spark))
    return _only(docs, groups.where("doc_id <=> component_id"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 ids."""
    queries.send_code(spark)
    with open(queries.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return packing.pack(docs, file.read())
