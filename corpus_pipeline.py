"""A raw corpus made ready for training, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the stage before it left, and the folder of the tables, and returns a
DataFrame; ``run`` stores every stage's result before the next one reads it.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfreight.llm import exact_dedup, mixing, ngram_join, packing
from rowfreight.llm.queries import SOURCE_WEIGHTS, tokenizer, with_toxicity
from rowfreight.session import materialize
from rowfreight.tables import read

# Bounds how many unrelated texts share one sequence.
SEQUENCE_DOCUMENTS = 16
# Workers still hold memory of earlier stages, so the last one remembers fewer words than it could.
REMEMBERED_WORDS = 200_000


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Toxic documents go; the classifier is trained on the folder's labels."""
    whole = docs.select("text", F.struct(*docs.columns).alias("doc"))
    return with_toxicity(spark, whole, sf_dir).where("NOT is_toxic").select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document stays of each text."""
    return exact_dedup.drop_copies(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document stays of each group of near copies."""
    return ngram_join.drop_near_copies(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources reach their target weights; a document that is taken again is repeated."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, as token ids, with their places in sequences of 2,048 tokens and at most 16 pieces."""
    room = packing.Capacity(documents=SEQUENCE_DOCUMENTS)
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), room=room, max_words=REMEMBERED_WORDS)


STAGES = [
    ("toxicity", clean_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", unlike_documents),
    ("mixing sources to target weights", mixed_documents),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
