"""Draw the documents of a corpus that look most like a target collection.

Texts become bags of hashed n-grams.  A bucket that the target uses more often than the
corpus gains, one that it uses less often loses; a document's weight is the mean gain of its
features.  Adding Gumbel noise to the weights and taking the highest sums draws documents
without replacement in proportion to the exponent of their weights.

Features come from Arrow kernels over whole batches: lower-casing, splitting and flattening give
one long list of words, dictionary encoding turns it into numbers, and n-grams are
pairs of neighbouring numbers.  Only distinct n-grams are spelled out and hashed.
What the tasks send back is one count per bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed

#: What separates words: every ASCII character but letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE_BYTES = 4_000_000


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in runs of about ``SLICE_BYTES``; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield texts.slice(at, end - at)
        at = end


def features(texts: pa.Array, max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every n-gram of 1 to ``max_words`` words, and each text's word count."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BREAKS)
    owner, words = pc.list_parent_indices(lists), pc.list_flatten(lists)
    real = pc.not_equal(words, "")
    owner = owner.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = words.filter(real).dictionary_encode()
    single = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    vocabulary = coded.dictionary
    grams, spelled = single, vocabulary  # number of the n-gram that starts at each word; its text
    found, of_text = [], []
    for n in range(1, max_words + 1):
        if n > 1:
            inside = owner[n - 1:] == owner[:len(owner) - n + 1]
            pairs = grams[:len(inside)] * len(vocabulary) + single[n - 1:]
            distinct, numbers = np.unique(pairs[inside], return_inverse=True)
            first, last = np.divmod(distinct, max(len(vocabulary), 1))
            spelled = pc.binary_join_element_wise(spelled.take(pa.array(first)), vocabulary.take(pa.array(last)), " ")
            grams = np.zeros(len(inside), np.int64)
            grams[inside] = numbers
        else:
            inside = np.ones(len(owner), dtype=bool)
        hashed = np.array([zlib.crc32(g) % buckets for g in spelled.cast(pa.binary()).to_pylist()], dtype=np.int64)
        found.append(hashed[grams[inside]])
        of_text.append(owner[:len(inside)][inside])
    return np.concatenate(found), np.concatenate(of_text), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, text_col: str, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in _slices(batch.column(0)):
                total += np.bincount(features(part, max_words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = (texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(buckets, dtype=np.int64)
    for row in rows:
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares in target and corpus, per bucket, rounded down."""
    size = float(len(corpus))
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, id_col: str, text_col: str, gains: np.ndarray, max_words: int) -> DataFrame:
    """(id, n_words, n_features, weight) per document; weight: its features' mean gain, rounded down."""
    @F.arrow_udf("n_words long, n_features long, weight long")
    def judge(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), np.int64)]
        for part in _slices(texts):
            bucket, of_text, n_words = features(part, max_words, len(gains))
            n = np.bincount(of_text, minlength=len(part))
            total = np.bincount(of_text, weights=gains[bucket], minlength=len(part)).astype(np.int64)
            parts.append(np.stack([n_words, n, total // np.maximum(n, 1)]))
        return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(parts, axis=1))),
                                          ["n_words", "n_features", "weight"])
    return docs.select(F.col(id_col).alias("id"), judge.asNondeterministic()(F.col(text_col).cast("string"))
                       .alias("w")).select("id", "w.*")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, max_words: int = 2,
             buckets: int = 10_000, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) per row of ``docs``; ``rank`` counts the drawn ones from 1.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are
    drawn, rounded down: those with the highest scores, ties to the smaller id.
    ``score`` is the weight plus noise that depends on ``seed`` and id alone.  Words are runs
    of letters and digits, with A-Z lower-cased.  Null and empty texts have no
    features, weight 0, and are not drawn.  Rows with a null id have a null score and
    are not drawn; repeated rows count one by one.  With an empty target every gain
    stems from the corpus alone.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, max_words, buckets),
                         bucket_counts(target, target_col, max_words, buckets))
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
               .cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = checkpointed(weigh(docs, id_col, text_col, gains, max_words)
                          .withColumn("score", (F.col("weight") + noise).cast("long"))
                          .withColumn("fit", (F.col("n_words") >= least_words) & F.col("score").isNotNull()))
    # scores are whole numbers in a narrow range, so their counts are a small table
    counts = scored.where("fit").groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    cut = checkpointed(
        counts.select(F.col("score").alias("drawn"), F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"),
                      F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("quota"))
        .where("above < quota"))
    placed = scored.join(cut, F.col("fit") & (F.col("score") == F.col("drawn")), "left")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    chosen = placed.where("above is not null").withColumn("place", place)
    kept = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return (chosen.select(*kept, F.when(F.col("place") <= F.col("quota"), F.col("place")).cast("long").alias("rank"))
            .unionByName(placed.where("above is null").select(*kept, F.lit(None).cast("long").alias("rank"))))


def drawn_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws, with all their columns."""
    ranks = resample(docs, target, id_col=id_col, **options).where("rank is not null")
    return docs.join(ranks.select(id_col).distinct(), id_col, "left_semi")
