"""Mine hard negatives: rows of another label that score nearly as high as a true match.

For each anchor, first its best rows of the same label are found, its positives.  Each
positive's score opens a window just below it, and the best rows of other labels
inside that window are the negatives.

Inner products turn into distances by giving every vector one more coordinate that makes all of them
equally long.  A window of scores then is an annulus around the anchor.  The vectors lie in
a multiway tree: a node has several split points, and a vector goes to the nearest
one.  Each split point knows how near and how far the vectors of every sibling subtree
lie from it.  By the triangle inequality, a subtree whose range does not meet the
annulus holds nothing for that window and is left out.  What remains is compared exactly.

The split points come from a bounded sample; every vector is put into the tree and counts
in the ranges.  Leaves of any size are spread over tasks by id.  Anchors visit
the tasks in blocks of bounded size, and no task returns more than the k best rows of a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed

#: Vectors from which split points are chosen: those with the lowest hash of their id.
SAMPLE_ROWS = 8192
SPLITS = 12
#: A node with fewer sampled vectors is a leaf.
LEAF_SAMPLE = 96
#: Scores computed at once.
CELLS = 1_000_000
ROWS_AT_ONCE = 2048
#: One vector in so many is searched first, to know how high a window's rows reach.
PROBE = 64
#: Room for rounding in distances, as a share of the vectors' common length.
SLACK = 1e-6


@dataclass
class Node:
    """Split points, what lies below each, and how far each is from every subtree."""

    splits: np.ndarray
    below: list[int]  # the number of a node, or of a leaf as -1 - number
    low: np.ndarray = field(init=False)
    high: np.ndarray = field(init=False)

    def __post_init__(self):
        self.low = np.full((len(self.splits), len(self.splits)), np.inf)
        self.high = np.full((len(self.splits), len(self.splits)), -np.inf)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` to every row of ``b``."""
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


class Tree:
    """A multiway tree over vectors lifted to one common length."""

    def __init__(self, sample: np.ndarray, square: float):
        self.square = square  # of the common length
        self.nodes: list[Node] = []
        self.paths: list[list[tuple[int, int]]] = []  # per leaf: (node, subtree) from the root down
        self._grow(self.lift(sample), [])

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.square - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def _grow(self, points: np.ndarray, path: list[tuple[int, int]]) -> int:
        splits = self._far_apart(points) if len(points) >= LEAF_SAMPLE else points[:0]
        if len(splits) < 2:
            self.paths.append(path)
            return -len(self.paths)
        number, node = len(self.nodes), Node(splits, [])
        self.nodes.append(node)
        nearest = distances(points, splits).argmin(axis=1)
        for child in range(len(splits)):
            node.below.append(self._grow(points[nearest == child], [*path, (number, child)]))
        return number

    def _far_apart(self, points: np.ndarray) -> np.ndarray:
        """Up to ``SPLITS`` points, each as far as possible from those before it."""
        candidates = points[:SPLITS * 24]
        chosen, gap = [0], distances(candidates, candidates[:1])[:, 0]
        while len(chosen) < SPLITS and gap.max() > SLACK * max(self.square, 1) ** 0.5 * 10:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, distances(candidates, candidates[chosen[-1:]])[:, 0])
        return candidates[chosen]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        out, waiting = np.zeros(len(vectors), np.int32), [(0 if self.nodes else -1, np.arange(len(vectors)))]
        lifted = self.lift(vectors)
        while waiting:
            number, rows = waiting.pop()
            if number < 0:
                out[rows] = -1 - number
            elif len(rows):
                node = self.nodes[number]
                nearest = distances(lifted[rows], node.splits).argmin(axis=1)
                waiting += [(node.below[c], rows[nearest == c]) for c in range(len(node.splits))]
        return out

    def widen(self, leaf: int, vectors: np.ndarray) -> None:
        """Take vectors of a leaf into the ranges above it."""
        lifted = self.lift(vectors)
        for number, child in self.paths[leaf]:
            node = self.nodes[number]
            far = distances(lifted, node.splits)
            node.low[:, child] = np.minimum(node.low[:, child], far.min(axis=0))
            node.high[:, child] = np.maximum(node.high[:, child], far.max(axis=0))


class Windows:
    """The k highest scores in each window, over the leaves seen so far.

    A window belongs to an anchor and takes rows of its label (``same``) or of others,
    with scores from ``low`` to ``high``.
    """

    def __init__(self, tree: Tree, ids, labels, anchors, owner, low, high, same: bool, k: int):
        self.tree, self.ids, self.labels, self.anchors = tree, ids, labels, anchors
        self.owner, self.low, self.high, self.same, self.k = owner, low.copy(), high, same, k
        self.squares = (anchors ** 2).sum(axis=1) + tree.square
        self.to_splits: dict[int, np.ndarray] = {}
        self.found = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]  # window, score, id
        self.waiting = 0

    def reaching(self, leaf: int) -> np.ndarray:
        """Windows whose annulus meets the ranges of the leaf's subtree at every node above it."""
        which = np.flatnonzero(self.low <= self.high)
        slack = SLACK * self.tree.square ** 0.5
        for number, child in self.tree.paths[leaf]:
            node = self.tree.nodes[number]
            if number not in self.to_splits:
                flat = np.column_stack([self.anchors, np.zeros(len(self.anchors))])
                self.to_splits[number] = distances(flat, node.splits)
            own = self.owner[which]
            inner = np.sqrt(np.maximum(self.squares[own] - 2 * self.high[which], 0))[:, None]
            outer = np.sqrt(np.maximum(self.squares[own] - 2 * self.low[which], 0))[:, None]
            away, low, high = self.to_splits[number][own], node.low[:, child], node.high[:, child]
            nearest, farthest = np.maximum(away - high, low - away), away + high
            which = which[((nearest <= outer + slack) & (farthest >= inner - slack)).all(axis=1)]
        return which

    def add(self, leaf: int, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        which = self.reaching(leaf)
        step = max(1, CELLS // len(ids))
        for at in range(0, len(which), step):
            part = which[at:at + step]
            own, place = np.unique(self.owner[part], return_inverse=True)
            fits = ((labels == self.labels[own][:, None]) == self.same) & (ids != self.ids[own][:, None])
            scores = np.where(fits, self.anchors[own] @ vectors.T, -np.inf)[place]
            scores[scores > self.high[part][:, None]] = -np.inf
            if len(ids) > self.k:
                kth = np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
                self.low[part] = np.maximum(self.low[part], kth)
            window, row = np.nonzero((scores >= self.low[part][:, None]) & (scores > -np.inf))
            self.found.append((part[window], scores[window, row], ids[row]))
            self.waiting += len(row)
        if self.waiting > 500_000 + self.k * len(self.owner):
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, score, id) of the k best rows of each window, ties to the smaller id."""
        window, score, ids = map(np.concatenate, zip(*self.found))
        order = np.lexsort((ids, -score, window))
        window, score, ids = window[order], score[order], ids[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        last = place == self.k - 1
        self.low[window[last]] = np.maximum(self.low[window[last]], score[last])
        self.found = [(window[place < self.k], score[place < self.k], ids[place < self.k])]
        self.waiting = 0
        return self.found[0]


def _numpy(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)


def _runs(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(leaf, ids, labels, vectors) for neighbouring rows of one leaf."""
    leaf, ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("leaf", "id", "label"))
    vectors = _numpy(batch, width)
    edges = np.r_[0, np.flatnonzero(leaf[1:] != leaf[:-1]) + 1, len(leaf)]
    for a, b in zip(edges, edges[1:]):
        for at in range(a, b, ROWS_AT_ONCE):
            part = slice(at, min(b, at + ROWS_AT_ONCE))
            yield int(leaf[at]), ids[part], labels[part], vectors[part]


def scaled_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, label, vector): floor(scale * x) per component, without rows that hold a null or non-finite part."""
    good = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull())
            .where(good)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
            .distinct())


def planted_tree(rows: DataFrame, width: int) -> tuple[Tree, DataFrame]:
    """The tree over all of ``rows``, and the rows with their leaf, sorted by it."""
    square = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    points = sample.column(0).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    tree = Tree(points, square)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(tree.leaves(_numpy(batch, width))), *batch.columns],
                                  ["leaf", *batch.schema.names])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tree.__new__(Tree)
        own.square, own.paths, own.nodes = square, tree.paths, [Node(n.splits, n.below) for n in tree.nodes]
        for batch in batches:
            for leaf, _, _, vectors in _runs(batch, width):
                own.widen(leaf, vectors)
        for number, node in enumerate(own.nodes):
            i, j = np.nonzero(node.low <= node.high)
            yield pa.record_batch([np.full(len(i), number), i, j, node.low[i, j], node.high[i, j]],
                                  ["node", "i", "j", "low", "high"])

    placed = checkpointed(rows.mapInArrow(place, "leaf int, id long, label long, vector array<double>")
                          .repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id"))
    ranges = (placed.mapInArrow(measure, "node long, i long, j long, low double, high double")
              .groupBy("node", "i", "j").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    for r in ranges.collect():  # a few for each split point
        tree.nodes[r.node].low[r.i, r.j], tree.nodes[r.node].high[r.i, r.j] = r.low, r.high
    return tree, placed


def mine_hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, percent: int = 80,
                        id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                        scale: int = 256, block_values: int = 1_000_000) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` is a condition on the column ``id``.  Scores are inner products of the
    vectors' components as floor(scale * x), and must stay below 2 ** 53.  An anchor's positives are its
    ``positives`` best other rows of its label.  Per positive, ``negatives`` rows of other
    labels are returned: the best of those that reach ``percent`` of the positive's score and do not
    exceed it.  Ties go to the smaller id.  Positives below 0 have no negatives.

    Labels are whole numbers.  Rows with a null id, label or vector, or a null or non-finite
    component, take no part; repeated rows count once; a shorter vector counts as ending
    in zeros.  ``block_values`` bounds the anchor components held in memory at a time.
    """
    spark = vectors.sparkSession
    known = checkpointed(scaled_vectors(vectors, id_col, label_col, vector_col, scale))
    width = max(1, known.agg(F.max(F.size("vector"))).first()[0] or 0)
    if not known.where(is_anchor).limit(1).count():
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    filled = known.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    tree, rows = planted_tree(filled, width)

    def search(ids, labels, anchors, owner, low, high, same: bool, k: int) -> DataFrame:
        """The k best rows of each window: (window, place, id, score)."""
        def scan(part: DataFrame) -> DataFrame:
            bounds = low.copy()

            def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                windows = Windows(tree, ids, labels, anchors, owner, bounds, high, same, k)
                for batch in batches:
                    for run in _runs(batch, width):
                        windows.add(*run)
                window, score, found = windows.best()
                yield pa.record_batch([window, found, score.astype(np.int64)], ["window", "id", "score"])

            best = Window.partitionBy("window").orderBy(F.desc("score"), "id")
            return (part.mapInArrow(visit, "window long, id long, score long")
                    .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k))

        probe = scan(rows.where(F.pmod(F.xxhash64("id"), F.lit(PROBE)) == 0)).where(F.col("place") == k)
        for r in probe.select("window", "score").collect():  # one for each window of the block at most
            low[r.window] = max(low[r.window], r.score)
        return checkpointed(scan(rows))

    def mine(block: list) -> DataFrame:
        ids, labels = (np.array([row[c] for row in block], dtype=np.int64) for c in ("id", "label"))
        anchors = np.array([row.vector for row in block], dtype=float).reshape(-1, width)
        everything = np.full(len(block), np.inf)
        true = search(ids, labels, anchors, np.arange(len(block)), -everything, everything, True, positives).toPandas()
        score = true["score"].to_numpy(np.int64)
        keys, numbers = np.unique(np.stack([true["window"].to_numpy(np.int64), score]), axis=1, return_inverse=True)
        near = search(ids, labels, anchors, keys[0], -(-percent * keys[1] // 100).astype(float), keys[1].astype(float),
                      False, negatives)
        pairs = spark.createDataFrame(
            pd.DataFrame({"anchor_id": ids[true["window"].to_numpy(np.int64)], "positive_id": true["id"],
                          "positive_score": score, "window": numbers.ravel()}),
            "anchor_id long, positive_id long, positive_score long, window long")
        return pairs.join(near, "window").select("anchor_id", "positive_id", F.col("place").alias("rank"),
                                                 F.col("id").alias("negative_id"), "positive_score",
                                                 F.col("score").alias("negative_score"))

    found, block = [], []
    for row in rows.where(is_anchor).select("id", "label", "vector").toLocalIterator():
        block.append(row)
        if len(block) * width >= block_values:
            found.append(mine(block))
            block = []
    if block:
        found.append(mine(block))
    return reduce(DataFrame.unionByName, found)
