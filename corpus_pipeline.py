"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder of tables) that takes all documents the
stage before has kept.  ``run`` applies them in order and stores what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import benchmark_leaks, near_duplicates, packing, quality_rules, repeated_text
from barwise.llm.queries import read_table, tokenizer_file
from barwise.llm.shared_files import stored


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules refuse."""
    return quality_rules.good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut long passages that an earlier document has too."""
    return repeated_text.with_shorter_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, tables, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_copies),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; the result of the last one."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
