"""The corpus jobs as functions of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.benchmark_leaks import benchmark_matches
from barwise.llm.main_text import main_texts
from barwise.llm.near_duplicates import near_duplicates
from barwise.llm.nearest_vectors import nearest
from barwise.llm.ngram_model import score_texts
from barwise.llm.packing import pack
from barwise.llm import quality_rules
from barwise.llm.quality_model import quality_scores
from barwise.llm.repeated_text import without_repeats
from barwise.llm.token_ids import read_corpus, write_corpus
from barwise.llm.toxic_spans import toxicity


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def token_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as a binary corpus of token ids and read it back."""
    docs = read_table(spark, tables, "documents")
    return read_corpus(write_corpus(docs, tokenizer_file(), end_id=1))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack(read_table(spark, tables, "documents"), tokenizer_file())


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    found = quality_rules.quality_verdicts(read_table(spark, tables, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *[c for c in found.columns if c not in first])


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words they cover."""
    found = benchmark_matches(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest")


def fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document by a model that never saw the held-out fifth."""
    held_out = fold(5) == 0
    scores = quality_scores(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and spans of every document by a model that never saw the held-out third."""
    held_out = fold(3) == 1
    scores = toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, tables, "documents"), width=3, percent=85)


def text_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Likelihood of every document under a model that never saw the held-out fifth."""
    held_out = fold(5) == 1
    scores = score_texts(read_table(spark, tables, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of earlier text, and what is left."""
    left = without_repeats(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(read_table(spark, tables, "pages"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, among all embeddings."""
    found = nearest(read_table(spark, tables, "embeddings"), "embedding", F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", "vec_id", "score")
