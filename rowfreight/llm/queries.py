"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes the session and the folder and returns one row per
document, piece or neighbour; long texts and ids are returned as checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfreight.llm import (
    collocations,
    decontamination,
    exact_dedup,
    mixing,
    nearest,
    ngram_join,
    packing,
    secret_scan,
    sharding,
    token_counts,
    token_files,
    toxicity,
)
from rowfreight.tables import read

SOURCE_WEIGHTS = (5, 2, 1)
# Junk text is told first; how junky a text looks then helps to judge insults.
TOXIC_CHAIN = ("junk", "toxic")
TOXIC_FROM = 0.4


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into eight shards of equal row counts."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    out = sharding.shuffle_into_shards(docs, shards=8)
    return out.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as read back from compressed token files in id order."""
    docs = read(spark, folder, "documents")
    segments = token_files.write_token_files(docs, tokenizer("byte_bpe_50k.json"), end_id=2)
    out = token_files.read_documents(segments)
    return out.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.mark_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted from flat token files by their separators."""
    end_of_text = 50256
    docs = read(spark, folder, "documents")
    blocks = token_counts.write_token_blocks(docs, tokenizer("byte_bpe_50k.json"), end_of_text)
    return token_counts.count_document_tokens(blocks, end_of_text)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    docs = read(spark, folder, "documents")
    out = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))
    return out.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix to the source weights takes."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    out = mixing.mix(docs, SOURCE_WEIGHTS)
    return out.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of passwords, access keys and long hexadecimal values in every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs).select("doc_id", "secrets")
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), spans.alias("spans")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans"
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    rows = read(spark, folder, "embeddings")
    return nearest.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=20)


def with_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with category probabilities and ``is_toxic``, by a chain trained on the folder's labels."""
    labels = read(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    models = toxicity.train_chain(read(spark, folder, "documents"), labels, TOXIC_CHAIN)
    scored = toxicity.score_documents(docs, models, TOXIC_CHAIN)
    return scored.withColumn("is_toxic", F.col("p_toxic") >= TOXIC_FROM)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return with_toxicity(spark, docs, folder).drop("text")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies (0.75 of all five-word shingles in common)."""
    return ngram_join.near_copies(read(spark, folder, "documents").select("doc_id", "text"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words and items of benchmark passages in it."""
    docs, benchmark = (read(spark, folder, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of each language."""
    return collocations.collocations(read(spark, folder, "documents"))
