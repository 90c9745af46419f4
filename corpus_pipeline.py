"""Clean a corpus for language-model training in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame.  Its result is written
and read again before the next stage, so a lost executor repeats no earlier stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import decontamination, language_id, line_dedup, piece_sampling, simhash
from riskmart.llm.jobs import PIECE_MODEL
from riskmart.session import work_dir
from riskmart.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language: null texts and those without letters."""
    found = language_id.identify_languages(docs, language_id.learn_profiles(docs))
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut repeated passages out of the texts; documents of which nothing is left go."""
    cut = line_dedup.drop_repeated_lines(docs).where(
        (F.col("lines_removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=4, max_bits=4).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark")).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add sampled SentencePiece ids and the text that they decode to."""
    vocabulary = piece_sampling.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    found = piece_sampling.encode_and_compare(F.col("text"), F.col("doc_id"), vocabulary)
    added = ("pieces", "n_pieces", "lossless")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return docs.select(F.struct("*").alias("row"), found.alias("found")).select(
        *kept, "found.pieces", F.size("found.pieces").alias("n_pieces"), "found.lossless")


STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; the results lie under ``spark.checkpoint.dir``."""
    target = work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
