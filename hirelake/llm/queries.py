"""Jobs over the corpus tables; each takes ``(spark, sf_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (byte_bpe, chat, fingerprints, html_text, line_dedup, packing, shingle_join, source_mix,
                          token_alignment, top_k, toxicity, transcripts, url_reputation)
from hirelake.llm.code import send_code
from hirelake.session import new_run_folder, shared_folder


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    send_code(spark)
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def checkpointer(spark: SparkSession):
    """Stores a DataFrame in the session's shared folder, so that lost executors lose nothing."""
    shared_folder(spark)
    return lambda frame: frame.checkpoint()


def table_store(spark: SparkSession):
    """Writes a DataFrame as Parquet to the shared folder and reads it back, column by column."""
    def store(frame: DataFrame) -> DataFrame:
        folder = new_run_folder(spark, "corpus")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    return store


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited copy's and the next document's."""
    return fingerprints.compare_edited(spark, read(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labelled ones."""
    return toxicity.score(spark, read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"), checkpointer(spark))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its number of lines and the numbers of those that repeat an
    earlier line, from 0."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    removed = line_dedup.removed_by_document(docs, table_store(spark))
    lines = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("n_lines"))
    return lines.join(removed, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))


# Turns of a conversation that one transcript holds.
TRANSCRIPT_TURNS = 1000


def chat_transcripts(conversations: DataFrame) -> DataFrame:
    """Conversations as plain text: ``conv_id``, ``part``, ``text`` and ``spoken_by``, the role of
    each line. An empty line ends a turn; one turn in eight has no speaker marker. Rows that repeat
    a turn's number, role and text count once."""
    text = F.coalesce("text", F.lit(""))
    marker = F.when(F.pmod(F.xxhash64("conv_id", "turn"), F.lit(8)) == 0, "").otherwise(
        F.coalesce(F.concat(F.initcap("role"), F.lit(": ")), F.lit("")))
    said = F.struct("turn", F.concat(marker, text, F.lit("\n")).alias("text"), "role")
    turns = F.array_sort(F.collect_set(said))
    lines = F.transform("turns", lambda turn: F.array_repeat(turn["role"], F.size(F.split(turn["text"], "\n", -1))))
    part = F.floor(F.coalesce("turn", F.lit(0)) / TRANSCRIPT_TURNS).alias("part")
    return (conversations.groupBy("conv_id", part).agg(turns.alias("turns"))
            .select("conv_id", "part", F.array_join("turns.text", "\n").alias("text"), F.flatten(lines).alias("spoken_by")))


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every turn found in the transcripts of all conversations, rendered canonically, with the
    number of its lines and of those whose speaker was recovered."""
    stored = table_store(spark)(chat_transcripts(read(spark, sf_dir, "conversations")))  # read several times
    turns = transcripts.split_turns(stored)
    spoken_by = F.slice("spoken_by", F.col("first_line") + 1, F.col("n_lines"))
    right = F.size(F.filter(spoken_by, lambda role: role == F.col("role")))
    return chat.render(turns.withColumn("right_lines", right).drop("spoken_by", "first_line"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return shingle_join.near_duplicates(spark, read(spark, sf_dir, "documents"), table_store(spark))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 1,024 ids, with the CRC-32 of each piece's ids."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = packing.pack(read(spark, sf_dir, "documents"), file.read(), width=1024, end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded by the multilingual ranks and decoded again, as digests of its ids,
    of the characters they start at, and of the decoded bytes."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        tokenizer = byte_bpe.tokenizer_from_ranks(file.read())
    encoded = byte_bpe.encode(read(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer, offsets="offsets").withColumn(
        "offsets", F.xxhash64("offsets"))
    return byte_bpe.decode(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.col("offsets").alias("offsets_hash"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, sf_dir, "pages").select("page_id", "url", "html")
    return html_text.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


# Whole domains and language folders that are judged without regard to their reputation.
URL_RULES = [
    url_reputation.Rule("allow", "org", "/"),
    url_reputation.Rule("block", "example.org", "/es/"),
    url_reputation.Rule("block", "example.org", "/en/1"),
    url_reputation.Rule("allow", "com", "/fr/"),
    url_reputation.Rule("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's url judged by the rules, else by its host's reputation.

    A page shows the document whose number its path holds; a page is bad if that document's
    labels call it toxic or of low quality."""
    pages = read(spark, sf_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_reputation.path_of(F.col("url")), r"/(\d{1,18})(?:[./]|$)", 1)
    labels = read(spark, sf_dir, "labels").select(
        "doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int").alias("bad"))
    outcomes = pages.select("page_id", number.try_cast("bigint").alias("doc_id")).join(labels, "doc_id")
    return url_reputation.judge(pages, outcomes.select("page_id", "bad"), URL_RULES)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others of highest inner product."""
    vectors = read(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return top_k.top_k(spark, vectors.where("vec_id % 100 = 0"), vectors, k=10)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes, when
    sources weigh 3, 1 and 2 in turn and none is taken more than twice."""
    weigh = source_mix.cyclic_weights(3, 1, 2)
    mixed = source_mix.mix(read(spark, sf_dir, "documents"), weigh, table_store(spark), share=1.5, epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens by a byte-level and a piece vocabulary, aligned and counted."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = token_alignment.align(read(spark, sf_dir, "documents"), tokenizer, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    scored = token_alignment.score_links(
        aligned.select("doc_id", "n_a", "n_b", digest, "links"), token_alignment.piece_count(model), table_store(spark))
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                         "groups_sha256")
