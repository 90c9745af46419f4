"""Group near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints link when at most ``max_bits`` bits differ.  To find links without
comparing all pairs, a fingerprint is cut into three segments.  Of up to four
differing bits, some two segments hold at most two, and there both sides share a
Golay codeword key in each of the two segments.  Every fingerprint gets the keys of
all three segment pairs; those that share a key are compared bit by bit.

Equal fingerprints are one node from the start, so exact copies cost nothing.
A key that very many different fingerprints share is searched by spreading from
one fingerprint to all unvisited ones near it, which yields a tree instead of all
pairs and loses no connection.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.components import connected_components
from riskmart.llm.golay import codeword_keys
from riskmart.operators.common import checkpointed

#: Segments of a fingerprint as (lowest bit, width).
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 4
#: Up to this many fingerprints under one key are compared pair by pair.
SMALL_GROUP = 32


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """SimHash of a text's word shingles, unsigned; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts, ends[min(words_per_shingle, len(words)) - 1:].tolist())],
                      dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<u8")[0])


def fingerprint_column(text_col: str, words_per_shingle: int):
    """The fingerprint of a text column as a long (the same 64 bits, signed)."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, words_per_shingle) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))
    return of(text_col)


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, fingerprint) pairs: every codeword combination of every two segments."""
    keys = [codeword_keys((prints >> np.uint64(low)) & np.uint64((1 << width) - 1), width)
            for low, width in SEGMENTS]
    out_keys, out_prints = [], []
    for number, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        both = number << 24 | keys[i][:, :, None] << 12 | keys[j][:, None, :]
        used = (keys[i][:, :, None] >= 0) & (keys[j][:, None, :] >= 0)
        out_keys.append(both[used])
        out_prints.append(np.repeat(prints, used.sum(axis=(1, 2))))
    return np.concatenate(out_keys).astype(np.int32), np.concatenate(out_prints)


def _spread(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a large group as all pairs within ``max_bits`` would."""
    left = np.unique(prints)
    while len(left):
        queue, left = [left[:1]], left[1:]
        while queue and len(left):
            front = queue.pop()
            for at in front:
                near = np.bitwise_count(left ^ at) <= max_bits
                if near.any():
                    reached, left = left[near], left[~near]
                    yield np.full(len(reached), at), reached
                    queue.append(reached)


def links_in_groups(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints under equal keys; ``keys`` are sorted."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[first, len(keys)])
    found = [(prints[:0], prints[:0])]
    for at, size in zip(first[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        found += _spread(prints[at:at + size], max_bits)
    small = np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes)
    keys, prints = keys[small], prints[small]
    for step in range(1, SMALL_GROUP):
        near = (keys[step:] == keys[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_bits)
        found.append((prints[:-step][near], prints[step:][near]))
        if not (keys[step:] == keys[:-step]).any():
            break
    return tuple(map(np.concatenate, zip(*found)))


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) among distinct fingerprints (column ``print``) that connect all within ``max_bits``."""
    def with_keys(batches):
        for batch in batches:
            key, value = segment_keys(batch.column(0).to_numpy().view(np.uint64))
            value = value.view(np.int64)
            for at in range(0, len(key), 100_000):
                yield pa.record_batch([key[at:at + 100_000], value[at:at + 100_000]], ["key", "print"])

    def compare(batches):
        def links(keys, values):
            a, b = links_in_groups(keys, values, max_bits)
            return pa.record_batch([a.view(np.int64), b.view(np.int64)], ["a", "b"])

        keys, values = np.empty(0, np.int32), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            # the last key may go on in the next batch
            done = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield links(keys[:done], values[:done])
            keys, values = keys[done:], values[done:]
        yield links(keys, values)

    return (prints.select("print").mapInArrow(with_keys, "key int, print long")
            .repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")
            .distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words_per_shingle: int = 4, max_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``; ``fingerprint`` is a signed long.

    ``component_id`` is the smallest id that a document reaches over links of at most
    ``max_bits`` differing bits, itself included.  Texts with fewer words than a
    shingle hash as a whole; null and empty texts have fingerprint 0 and form one
    group.  Letters A-Z count as lower-case.  Ids are integers; rows with a null id
    keep a place in their group, and a group without any id has a null one.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}: beyond it two near fingerprints "
                         "need not share a key")
    prints = checkpointed(docs.select(F.col(id_col).alias("id"),
                                      fingerprint_column(text_col, words_per_shingle).alias("print")))
    nodes = prints.groupBy("print").agg(F.min("id").alias("low"))
    roots = connected_components(link_fingerprints(nodes, max_bits))
    placed = (nodes.join(roots, nodes["print"] == roots["node"], "left")
              .select("print", "low", F.coalesce("root", "print").alias("root")))
    groups = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    named = placed.join(groups, "root").select(F.col("print").alias("known"), "component_id")
    return prints.join(named, prints["print"] == named["known"]).select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **options) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    later = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(later, id_col, "left_anti")
