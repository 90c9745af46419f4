"""Find passages that repeat across documents by content-defined chunks.

A gear hash rolls over each text: every byte shifts the hash and adds a fixed random
number, so its low bits depend only on the last few bytes.  A chunk ends where those
bits meet a condition.  An insertion moves the chunks after it but does not change
them, and equal passages fall into equal chunks wherever they stand.  Chunks are
small, and short phrases recur by chance, so what is matched is a 64-bit digest over as
many consecutive chunks as hold a passage's least number of words.  All of these words
then stand in the same order in one other place.  Overlapping matches join into one
passage.

Such windows are many, so a row holds its four positions in two numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed

#: One random number per byte value, made from the value itself.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([i]), 1) for i in range(256)], dtype=np.uint32)
#: The gear hash looks back over this many bytes.
REACH = 16
#: A window: its document, start and end, words before its start and its end, digest, and whether the
#: document has it before.
WINDOWS = "doc long, span long, place long, digest long, again boolean"


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte, over the last 16 bytes, by doubling the reach."""
    hashes = GEAR[data]
    reach = 1
    while reach < REACH:
        further = hashes.copy()
        further[reach:] += hashes[:-reach] << np.uint32(reach)
        hashes, reach = further, reach * 2
    return hashes & np.uint32((1 << REACH) - 1)


def chunk_ends(data: np.ndarray, word_bits: int = 2, other_bits: int = 10) -> np.ndarray:
    """Byte offsets where chunks end, the last one included.

    One white space in 2**word_bits ends a chunk, so words stay whole; so does one
    other character in 2**other_bits, for texts without white space.
    """
    top = gear_hash(data) >> np.uint32(REACH - other_bits)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    cut = np.where(space, top >> np.uint32(other_bits - word_bits), top) == 0
    cut[:-1] &= (data[1:] & 0xC0) != 0x80  # not inside a character
    cut[-1:] = True
    return np.flatnonzero(cut) + 1


def chunks(text: str) -> list[tuple[int, int, int, int]]:
    """(start, end, words, digest) of each chunk; positions count characters."""
    raw = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, dtype=np.uint8)
    ends = chunk_ends(data)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    word_starts = ~space & np.r_[True, space[:-1]][:len(data)]
    characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][np.r_[0, ends]].tolist()
    words = np.diff(np.r_[0, np.cumsum(word_starts)][np.r_[0, ends]]).tolist()
    digest, edges = xxhash.xxh3_64_intdigest, [0, *ends.tolist()]
    return [(a, b, n, digest(raw[i:j])) for a, b, n, i, j in
            zip(characters, characters[1:], words, edges, edges[1:])]


def windows(text: str, min_words: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(start, end, words before start, words before end, digest) of the shortest windows of ``min_words`` words.

    One window starts at each chunk in which a word starts, so a chunk lies in at most
    ``min_words`` of them.
    """
    parts = chunks(text)
    digests = np.array([part[3] for part in parts], dtype=np.uint64).tobytes()
    before = np.cumsum([0, *(part[2] for part in parts)])
    stops = np.searchsorted(before, before[:-1] + min_words).tolist()
    before = before.tolist()
    for i, stop in enumerate(stops):
        if stop > len(parts):
            break
        if parts[i][2]:
            yield (parts[i][0], parts[stop - 1][1], before[i], before[stop],
                   xxhash.xxh3_64_intdigest(digests[8 * i:8 * stop]))


def _window_rows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in WINDOWS.split(", ")]
    for batch in batches:
        docs, rows, again = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            first_end: dict[int, int] = {}
            for start, end, word, last_word, digest in windows(text.as_py(), min_words):
                docs.append(doc)
                rows.append((start << 32 | end, word << 32 | last_word, digest))
                again.append(first_end.setdefault(digest, end) <= start)
        if rows:
            span, place, digest = np.array(rows, dtype=np.uint64).view(np.int64).T.copy()
            table = pa.record_batch([pa.array(docs, pa.int64()), span, place, digest, pa.array(again)], names)
            for at in range(0, len(docs), 100_000):
                yield table.slice(at, 100_000)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 15) -> DataFrame:
    """Later occurrences of repeated passages: (doc_id, start, end, words, first_doc_id).

    The document with the smallest id keeps a passage; within a document its first
    place does.  ``first_doc_id`` names the first document that has the passage's longest
    window.  Positions count characters.  Repeats of fewer than ``min_words`` words in a
    row are chance and stay.  As a passage loses the chunks that it
    only partly fills, some dozen words at its edges may be left over.  Null and
    empty texts and rows with a null id have no passages; rows that share an id and a text
    count as one document.
    """
    parts = (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
             .where("doc is not null and text != ''")
             .mapInArrow(lambda batches: _window_rows(batches, min_words), WINDOWS))
    # a table of its own, so that the join can split a digest that very many windows share
    known = checkpointed(
        parts.groupBy("digest")
        .agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"), F.max("again").alias("within"))
        .where("first_doc < last_doc or within").select("digest", "first_doc"))
    later = (parts.join(known, "digest").where("doc > first_doc or again")
             .select("doc", "span", "place", "first_doc")
             .repartition("doc").distinct()
             .select("doc", "first_doc", F.expr("span >> 32").alias("start"),
                     F.expr("span & 4294967295").alias("end"), F.expr("place >> 32").alias("word"),
                     F.expr("place & 4294967295").alias("last_word")))
    by_place = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (later.withColumn("opens", F.when(reached >= F.col("start"), 0).otherwise(1))
            .withColumn("run", F.sum("opens").over(by_place))
            .groupBy("doc", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max("last_word") - F.min("word")).alias("words"),
                 F.max_by("first_doc", F.struct(F.expr("end - start"), "start")).alias("first_doc_id"))
            .select(F.col("doc").alias(id_col), "start", "end", "words", "first_doc_id"))


def cut_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with the given passages cut out of their texts."""
    cuts = (passages.groupBy(F.col(id_col).alias("id"))
            .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"))
    text = F.expr(
        f"if(cuts is null, row.{text_col}, aggregate(cuts, named_struct('at', 0L, 'out', ''), "
        f"(acc, c) -> named_struct('at', c.end, 'out', concat(acc.out, substring(row.{text_col}, "
        f"cast(acc.at as int) + 1, cast(c.start - acc.at as int)))), "
        f"acc -> concat(acc.out, substring(row.{text_col}, cast(acc.at as int) + 1))))")
    return rows.join(cuts, rows.doc == cuts.id, "left").select(
        *[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
