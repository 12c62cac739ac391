"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the one before it kept, with all their
columns, and its result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.llm import exact_dedup, language, ngram_join, packing
from snapreg.workspace import work_dir


def _without(docs: DataFrame, found: DataFrame, copy: Column) -> DataFrame:
    """The documents without those that ``found`` calls copies.

    If rows share an id, they go only when all of them are copies, so no text is
    lost; a document without an id stays.
    """
    copies = found.groupBy(F.col("doc_id").alias("copy_id")).agg(F.bool_and(copy).alias("all")).where("all")
    return docs.join(copies, F.col("doc_id") == F.col("copy_id"), "left_anti")


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter, also when no document is labelled."""
    found = language.identify(docs, language.train(docs), pred_col="_language", score_col="_score")
    return found.where((F.col("_language") != language.UNKNOWN) | F.col("text").rlike(r"\p{L}")).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of texts equal up to white space, keep the document with the smallest id."""
    return _without(docs, exact_dedup.find_duplicates(docs), ~F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group whose five-word shingles are at least 80 % alike, keep the document with the smallest id."""
    return _without(docs, ngram_join.near_duplicates(docs, n=5, percent=80), F.col("doc_id") != F.col("component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the packed pieces."""
    folder = work_dir(spark, "corpus_pipeline", fresh=True)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
