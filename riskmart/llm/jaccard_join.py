"""Join texts whose sets of word n-grams (shingles) have a high Jaccard similarity.

Shingles are hashed, and their hashes put them in one order for the whole corpus.  A
text's prefix is its first shingles in that order.  Two similar texts share some of their
prefixes, so only texts that meet in a prefix shingle need to be compared.

1. Texts with the same prefix and the same number of shingles form one group, which is
   handled as one text until the end.  Copies cost nothing.
2. Groups that meet in a shingle are filtered by their sizes and by a 512-bit sketch of the
   prefix, which differs in few bits where most of the prefix is shared.
3. Groups connected by what is left are expanded.  Their members are compared by whole
   sets, and only exact similarity makes a link.

Shingles that very many groups share (licences, menus) would bring together texts that have
little else in common.  A group that has enough other prefix shingles to meet every
similar group is not looked up under them.  Groups that consist mostly of such shingles
are joined without a filter, and compared by whole sets in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.components import connected_components
from riskmart.operators.common import checkpointed

#: Length of a prefix.  Each of the first 64 shingles of two texts' union is in both with a chance of at
#: least the similarity: at 0.8, fewer than 29 shared ones occur once in ten billion links.
PREFIX = 64
SURELY_SHARED = 29
#: A shingle with more groups is common.
COMMON = 256
#: Groups under one shingle that are compared pair by pair; more are searched by spreading.
FEW = 8
#: Shingles in a block of texts that are compared at once.
BLOCK_SHINGLES = 250_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; fewer words than a shingle make up a single one."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for w in words], dtype=np.uint64)
    width = min(words_per_shingle, len(words))
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def set_hash(hashes: np.ndarray, seed: int = 0) -> int:
    """A signed 64-bit hash of a set."""
    return int(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes(), seed)).astype(np.int64))


def connecting_links(starts: np.ndarray, codes: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links among sets that connect what all links would connect.

    Set i holds ``codes[starts[i]:starts[i + 1]]``, numbers from 0.  Spreads from one set to
    all unvisited ones similar to it, then from those.
    """
    sizes, marked = np.diff(starts), np.zeros(codes.max(initial=-1) + 1, dtype=bool)
    unvisited = np.ones(len(sizes), dtype=bool)
    for first in range(len(sizes)):
        queue = [first] if unvisited[first] else []
        unvisited[first] = False
        while queue and unvisited.any():
            at = queue.pop()
            own = codes[starts[at]:starts[at + 1]]
            marked[own] = True
            shared = np.add.reduceat(marked[codes], starts[:-1], dtype=np.int64)
            marked[own] = False
            near = unvisited & (100 * shared >= percent * (sizes + sizes[at] - shared))
            for other in np.flatnonzero(near).tolist():
                yield at, other
                queue.append(other)
            unvisited &= ~near


def _by_key(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Whole runs of rows with equal values in the first ``n_keys`` columns; rows arrive sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(n_keys)]
        changes = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
        if held and any(held[-1].column(i)[-1].as_py() != keys[i][0] for i in range(n_keys)):
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            last = int(changes[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
            batch = batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _similar_prefixes(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> Callable:
    """A test whether groups a and b (numbers or arrays) may be similar."""
    def test(a, b):
        small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        # whole sets differ in no more than this many shingles
        most = np.where(large <= PREFIX, (100 - percent) * (small + large) // (100 + percent),
                        2 * (PREFIX - SURELY_SHARED))
        apart = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=-1, dtype=np.int64)
        return (100 * small >= percent * large) & (apart <= most)
    return test


def _meeting_groups(keys: np.ndarray, test: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows under equal keys that pass ``test``, or enough of them to connect the same rows."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[first, len(keys)])
    few = np.flatnonzero(np.repeat(sizes <= FEW, sizes))
    for step in range(1, FEW):
        a, b = few[:-step], few[step:]
        same = keys[a] == keys[b]
        a, b = a[same], b[same]
        near = test(a, b)
        yield a[near], b[near]
    for start, size in zip(first[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()):
        left = np.arange(start, start + size)
        while len(left):
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                at = queue.pop()
                near = test(np.full(len(left), at), left)
                yield np.full(near.sum(), at), left[near]
                queue += left[near].tolist()
                left = left[~near]


def _described(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """(id, n, print, team, prefix, sketch) per row; ``print`` stands for the set, ``team`` for its group."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, teams, prefixes, sketches = [], [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), words_per_shingle)
                prefix = found[:PREFIX]
                bits = np.bincount((prefix & np.uint64(511)).astype(np.int64), minlength=512) & 1
                sizes.append(len(found))
                prints.append(set_hash(found))
                teams.append(set_hash(prefix, len(found)))
                prefixes.append(prefix.view(np.int64))
                sketches.append(np.packbits(bits.astype(np.uint8)).tobytes())
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, prints, teams)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *prefixes]))),
                 pa.array(sketches, pa.binary())], ["id", "n", "print", "team", "prefix", "sketch"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(describe, "id long, n long, print long, team long, prefix array<long>, sketch binary"))


def _candidate_links(groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between groups that may hold similar texts."""
    listed = groups.select("team", F.explode("prefix").alias("key"))
    met = checkpointed(listed.groupBy("key").agg(F.count("*").alias("met")).where("met > 1"))
    seen = (listed.join(met, "key").groupBy("team")
            .agg(F.collect_list(F.struct("key", (F.col("met") > COMMON).alias("common"))).alias("keys")))
    # a similar text shares at least so many shingles of this one's prefix
    shared = F.when(F.col("n") <= PREFIX, F.ceil(F.col("n") * percent / 100)).otherwise(SURELY_SHARED)
    rows = checkpointed(
        groups.join(seen, "team")
        .withColumn("bound", F.size(F.filter("keys", lambda k: k["common"])) >= shared)
        .select("team", "n", "sketch", F.explode(F.filter("keys", lambda k: ~k["common"] | F.col("bound"))).alias("k"))
        .select("k.key", "k.common", "team", "n", "sketch"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_key(batches, 1):
            key, team, n = (table.column(c).to_numpy() for c in ("key", "team", "n"))
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(-1, 8)
            found = list(_meeting_groups(key, _similar_prefixes(sketches, n, percent)))
            a, b = (team[np.concatenate(side)] for side in zip(*found))
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            yield pa.record_batch([pairs[0], pairs[1]], ["a", "b"])

    near = (rows.where("not common").select("key", "team", "n", "sketch").repartition("key")
            .sortWithinPartitions("key").mapInArrow(compare, "a long, b long"))
    common = rows.where("common").select("key", "team")
    least = checkpointed(common.groupBy("key").agg(F.min("team").alias("b")))
    return near.unionByName(common.join(least, "key").select(F.col("team").alias("a"), "b")).distinct()


def _verified_links(members: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between similar sets; ``members``: (cell, blocks, print, text), compared within each cell.

    A cell that is too large for one task is cut into ``blocks``, and every two of them meet in a task.
    """
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    dealt = (members.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("blocks = 1 or own != other")
             .select("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_key(batches, 3):
            place = np.stack([table.column(i).to_numpy() for i in range(3)])
            prints, texts = table.column("print").to_numpy(), table.column("text")
            edges = np.r_[0, np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1, len(prints)]
            found = [np.empty((0, 2), np.int64)]
            for a, b in zip(edges.tolist(), edges[1:].tolist()):
                # rows that share an id may have brought another text along
                sets = {p: s for p, s in ((prints[i], shingles(texts[i].as_py(), words_per_shingle))
                                          for i in range(a, b)) if set_hash(s) == p}
                if len(sets) > 1:
                    codes = np.unique(np.concatenate(list(sets.values())), return_inverse=True)[1]
                    links = list(connecting_links(np.cumsum([0, *map(len, sets.values())]), codes, percent))
                    found.append(np.array(list(sets))[np.array(links, dtype=np.int64).reshape(-1, 2)])
            pairs = np.concatenate(found)
            yield pa.record_batch([pairs[:, 0].copy(), pairs[:, 1].copy()], ["a", "b"])

    return (dealt.repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")
            .mapInArrow(compare, "a long, b long"))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 5,
                  percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs``.

    Two texts link when their shingle sets' intersection is at least ``percent`` hundredths of
    their union; ``component_id`` is the smallest id reachable over links, a row's own
    included.  Letters A-Z count as lower-case and ASCII white space separates words.  A text with
    fewer words than a shingle has one shingle, the whole.  Null and blank texts have none
    and link with nothing.  Ids are whole numbers; a row with a null id keeps a place in its
    component, which is null if no member has an id.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be 80 to 100: texts less alike may share too little of their prefixes")
    rows = checkpointed(_described(docs, id_col, text_col, words_per_shingle))
    sets = checkpointed(rows.where("n > 0").groupBy("print").agg(
        F.min("id").alias("low"), F.first("n").alias("n"), F.first("team").alias("team")))
    teams = rows.where("n > 0").groupBy("team").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"),
                                                    F.first("sketch").alias("sketch"))
    cells = connected_components(_candidate_links(checkpointed(teams), percent))
    placed = sets.join(cells, sets["team"] == cells["node"], "left").select(
        "print", "low", "n", F.coalesce("root", "team").alias("cell"))
    crowded = checkpointed(placed.groupBy("cell").agg(
        F.count("*").alias("sets"), F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
        .where("sets > 1").select("cell", "blocks"))
    wanted = checkpointed(placed.join(crowded, "cell"))
    # one text for each set
    texts = docs.select(F.col(id_col).cast("long").alias("low"), F.col(text_col).cast("string").alias("text"))
    members = texts.join(wanted, texts["low"].eqNullSafe(wanted["low"])).select(
        "cell", "blocks", "print", "text")
    links = _verified_links(members, words_per_shingle, percent)
    roots = connected_components(links)
    named = sets.join(roots, sets["print"] == roots["node"], "left").select(
        "print", "low", F.coalesce("root", "print").alias("root"))
    lowest = checkpointed(named.groupBy("root").agg(F.min("low").alias("component_id")))
    found = checkpointed(named.join(lowest, "root").select(F.col("print").alias("known"), "component_id"))
    return rows.join(found, (F.col("n") > 0) & (rows["print"] == found["known"]), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
