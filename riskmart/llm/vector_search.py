"""Exact search for the vectors with the highest inner product with each query.

Vectors are sorted by length and cut into buckets of similar length.  A query's
k-th best score so far, divided by its own and the bucket's length, is the cosine
that a vector of the bucket must reach.  Above 1 the bucket is skipped.  A high
cosine leaves only vectors whose coordinates lie near the query's (coordinate
pruning); a low one only cuts off the bucket's short end (length pruning).  What is
left is verified by its exact integer product.

Queries go to the executors in blocks of bounded size, each in one pass over the
vectors; each pass returns no more than k rows per query and task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed

BUCKET_ROWS = 1024
#: From this local cosine on, coordinates prune better than lengths.
COORDINATE_COSINE = 0.6
FOCUS_COORDINATES = 3
#: Room for rounding in bounds; scores themselves are exact.
SLACK = 1e-9


def _matrix(rows, width: int) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    out = np.zeros((len(rows), width), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row[:width]
    return out


class BestMatches:
    """The k best scores of each query over the buckets seen so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        self.unit = queries / np.maximum(self.lengths, 1e-300)[:, None]
        self.focus = np.argsort(-np.abs(self.unit), axis=1)[:, :FOCUS_COORDINATES]
        self.bound = np.full(len(ids), -np.inf)
        self.found = tuple(np.empty(0, np.int64) for _ in range(3))  # query, score, vector id

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in a bucket, sorted by falling length."""
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        reach = self.lengths * lengths[0]
        alive = self.bound <= reach * (1 + SLACK)
        cosine = np.where(reach > 0, self.bound / np.maximum(reach, 1e-300), -np.inf)
        by_coordinate = alive & (cosine >= COORDINATE_COSINE)
        exact = reach.max(initial=0) < 2 ** 52  # then float products of integers are exact
        pairs = [self._by_length(np.flatnonzero(alive & ~by_coordinate), vectors, lengths, exact),
                 self._by_coordinate(np.flatnonzero(by_coordinate), cosine, vectors, lengths)]
        query, row, score = map(np.concatenate, zip(*pairs))
        other = ids[row] != self.ids[query]
        self._keep(query[other], score[other], ids[row[other]])

    def _by_length(self, which, vectors, lengths, exact):
        least = self.bound[which] / np.maximum(self.lengths[which], 1e-300) * (1 - SLACK)
        rows = int(np.searchsorted(-lengths, -least.min(initial=np.inf), side="right"))
        left, right = self.queries[which], vectors[:rows]
        scores = ((left.astype(float) @ right.T.astype(float)).astype(np.int64) if exact
                  else left @ right.T)
        bound = self.bound[which]
        if rows > self.k + 1:  # one place more, as the query itself may be among them
            bound = np.maximum(bound, np.partition(scores, rows - self.k - 1, axis=1)[:, rows - self.k - 1])
        query, row = np.nonzero(scores >= bound[:, None])
        return which[query], row, scores[query, row]

    def _by_coordinate(self, which, cosine, vectors, lengths):
        least = np.clip(cosine[which] * (1 - SLACK), 0, 1)[:, None]
        unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        near = np.ones((len(which), len(vectors)), dtype=bool)
        for f in self.focus[which].T:
            own = self.unit[which, f][:, None]
            spread = np.sqrt((1 - least ** 2) * np.maximum(0, 1 - own ** 2)) + SLACK
            low = np.where(-own > least, -1 - SLACK, own * least - spread)
            high = np.where(own > least, 1 + SLACK, own * least + spread)
            near &= (unit[:, f].T >= low) & (unit[:, f].T <= high)
        query, row = np.nonzero(near)
        scores = np.concatenate([np.empty(0, np.int64)] + [
            np.einsum("ij,ij->i", self.queries[which[query[i:i + 100_000]]], vectors[row[i:i + 100_000]])
            for i in range(0, len(query), 100_000)])
        good = scores >= self.bound[which[query]]
        return which[query[good]], row[good], scores[good]

    def _keep(self, query, score, ids) -> None:
        query, score, ids = (np.concatenate(x) for x in zip(self.found, (query, score, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.k
        last = place == self.k - 1
        self.bound[query[last]] = score[last]
        self.found = query[best], score[best], ids[best]


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, vector, size): floor(scale * x) per component; vectors with a null or non-finite one go."""
    good = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(good)
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .distinct()
            .withColumn("size", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2)))


def top_inner_products(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 256,
                       block_values: int = 2_000_000) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k highest integer inner products per query.

    ``is_query`` is a condition on the column ``id`` that picks the queries; every
    other vector is a candidate.  Components become floor(scale * x).  Ties go to the
    smaller id.  Vectors that are null or hold a null or non-finite component take no
    part; repeated rows count once; a shorter vector counts as ending in zeros.
    ``block_values`` bounds the query components held in memory at a time.
    """
    known = whole_vectors(vectors, id_col, vector_col, scale)
    by_size = checkpointed(known.repartitionByRange(F.desc("size"), "id")
                           .sortWithinPartitions(F.desc("size"), "id"))
    width = by_size.agg(F.max(F.size("vector"))).first()[0] or 0

    def search(block: list) -> DataFrame:
        ids = np.array([row.id for row in block], dtype=np.int64)
        queries = _matrix([row.vector for row in block], width)

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = BestMatches(ids, queries, k)
            for batch in batches:
                for at in range(0, len(batch), BUCKET_ROWS):
                    part = batch.iloc[at:at + BUCKET_ROWS]
                    best.add(part["id"].to_numpy(), _matrix(part["vector"].to_list(), width))
            query, score, found = best.found
            yield pd.DataFrame({"query_id": ids[query], "vec_id": found, "score": score})

        return checkpointed(by_size.select("id", "vector").mapInPandas(
            scan, "query_id long, vec_id long, score long"))

    found, block = [], []
    for row in by_size.where(is_query).select("id", "vector").toLocalIterator():
        block.append(row)
        if len(block) * max(width, 1) >= block_values:
            found.append(search(block))
            block = []
    found.append(search(block))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
