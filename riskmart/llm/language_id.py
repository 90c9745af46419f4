"""Identify the language of texts by the ranks of their character n-grams.

A language's profile lists its most frequent letter n-grams in order.  A text is
ranked the same way, and each of its n-grams is charged by how far its place is from
the profile's: the out-of-place distance.  The nearest profile names the language.

Profiles are learned from all labelled texts.  Executors count n-grams a batch at a
time, Spark adds the counts up, and only the profiles themselves, a few hundred
n-grams for each language, come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.llm.batches import count_codes

UNKNOWN = "und"
PROFILE_SIZE = 400
#: Bits of a code point; an n-gram's code holds three.
POINT_BITS = 21


@lru_cache(maxsize=None)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], dtype=np.int64)


def ngrams(text: str) -> np.ndarray:
    """Codes of all letter n-grams of one to three characters, word edges included as 0."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = _letters()[points]
    one = letters[letters > 0]
    a, b = letters[:-1], letters[1:]
    two = (a << POINT_BITS | b)[(a > 0) | (b > 0)]
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    three = (a << 2 * POINT_BITS | b << POINT_BITS | c)[b > 0]
    # negative codes keep pairs apart from triples; single letters would equal pairs otherwise
    return np.concatenate([one, -1 - two, three])


def most_frequent(text: str, size: int) -> np.ndarray:
    """The codes of the text's most frequent n-grams, most frequent first, ties by code."""
    codes, counts = np.unique(ngrams(text), return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Most frequent n-gram codes per language, from all rows with a text and a language."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                codes, counts = count_codes(texts, lambda part: ngrams(" ".join(part)))
                yield pd.DataFrame({"lang": lang, "code": codes, "n": counts})

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    rows = (labelled.mapInPandas(count, "lang string, code long, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= size)
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "code"))).alias("codes"))
            .select("lang", "codes.code").collect())
    return {row.lang: np.array(row.code, dtype=np.int64) for row in sorted(rows)}


class Identifier:
    """Compares texts with profiles held in sorted arrays."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.size, self.names, self.sorted = size, list(profiles), []
        for codes in profiles.values():
            order = np.argsort(codes)
            self.sorted.append((codes[order], order))

    def identify(self, text: str | None) -> tuple[str, float]:
        """(language, score): 1 for equal ranks, 0 if no n-gram is in the profile."""
        top = most_frequent(text or "", self.size)
        if not len(top) or not self.names:
            return UNKNOWN, 0.0
        places, distances = np.arange(len(top)), []
        for codes, ranks in self.sorted:
            at = np.minimum(np.searchsorted(codes, top), len(codes) - 1)
            away = np.where(codes[at] == top, np.abs(ranks[at] - places), self.size)
            distances.append(int(away.sum()))
        best = int(np.argmin(distances))
        return self.names[best], 1 - distances[best] / (self.size * len(top))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text",
                       size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added, or replaced.

    A null text and one without letters have ``lang_pred`` ``und`` and score 0, as
    has every text if no profile was learned.  Equal distances go to the language
    whose name sorts first.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = Identifier(profiles, size)
        return pd.DataFrame([known.identify(t) for t in texts], columns=["lang", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*kept).alias("row"), predict(text_col).alias("found"))
    return rows.select(*[F.col("row")[c].alias(c) for c in kept], F.col("found.lang").alias("lang_pred"),
                       F.col("found.score").alias("score"))
