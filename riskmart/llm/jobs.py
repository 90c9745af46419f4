"""Runnable jobs over a folder of tables: ``documents``, ``benchmark``, ``pages`` and ``embeddings``.

Each takes (spark, folder), reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import (chunk_dedup, decontamination, importance_sampling, jaccard_join, language_id,
                          language_model, line_dedup, personal_data, piece_sampling, simhash, url_filter,
                          vector_search)
from riskmart.sources.tables import read_table

#: File name of the SentencePiece model in the tokenizer folder.
PIECE_MODEL = "piece_bpe_32k.model"


def _fold(id_col: str):
    """A row's fold, 0 to 4, from its id; used to hold rows out of training."""
    return F.crc32(F.col(id_col).cast("string")) % 5


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also slightly edited: doc_id, item_id, edits."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"),
                                      read_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th vector with all others."""
    return vector_search.top_inner_products(read_table(spark, folder, "embeddings"), F.col("id") % 50 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that occur earlier in the documents: doc_id, start, end, words, first_doc_id."""
    return chunk_dedup.repeated_passages(read_table(spark, folder, "documents"))


def sampled_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Sampled SentencePiece ids per document, and whether they decode to the very text.

    ``tokenizers`` is the folder that holds the model; environment variable
    TOKENIZER_DIR names it by default.
    """
    vocabulary = piece_sampling.Vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    found = piece_sampling.encode_and_compare(F.col("text"), F.col("doc_id"), vocabulary)
    return (read_table(spark, folder, "documents").select("doc_id", found.alias("found"))
            .select("doc_id", "found.pieces", F.size("found.pieces").alias("n_pieces"), "found.lossless"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict; hosts with a blocked word are listed."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    listed = url_filter.hosts_named(pages.select(url_filter.host_of(F.col("url")).alias("host")))
    return url_filter.judge_urls(pages, listed).drop("url")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; one document in five is held out of training."""
    held_out = _fold("doc_id") == 1
    return (language_model.score_texts(read_table(spark, folder, "documents"), ~held_out)
            .select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents; one document in five is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold("doc_id") == 0
    profiles = language_id.learn_profiles(docs.where(~held_out))
    return language_id.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")),
                                          profiles).drop("text")


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of three or more lines that occur earlier in the corpus."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts, a hash of the pattern spans, and all spans as text."""
    listed = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    base = "filter(spans, s -> s.kind != 'term')"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in personal_data.PATTERNS]
    return personal_data.find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *counts,
        F.sha2(F.array_join(F.expr(listed.format(base)), ","), 256).alias("base_sha256"),
        F.array_join(F.expr(listed.format("spans")), ",").alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), words_per_shingle=4,
                                           max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of 5-word shingles and its group of texts that share 80 % of theirs."""
    return jaccard_join.similar_texts(read_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents weighed by likeness to the benchmark, with the rank of the tenth that is drawn."""
    return importance_sampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                                        percent=10, least_words=20, max_words=1, buckets=10_000, seed=2024)
