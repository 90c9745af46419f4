"""Remove passages that repeat across a corpus, found as windows of consecutive lines.

Every run of three consecutive visible lines is hashed; blank lines between them do
not count.  A window that occurs more than once anywhere keeps its first occurrence,
by document id and then by position; the lines under its later occurrences go, with
the blank ones between them.  Overlapping windows merge, so a long repeated passage is
removed as a whole, while a single short line that many documents share by chance
stays, also where blank lines surround it.

Everything runs as DataFrame functions.  Windows travel as two hashes and a
position.  The first places of repeated windows are written down before the join with
all windows; adaptive execution can then split a window that very many documents share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed

LINES_PER_WINDOW = 3
#: What a line must hold to be visible: neither space nor control or format characters.
VISIBLE = r"[^\p{Z}\p{Cc}\p{Cf}]"


def _windows(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """One row per line window: hash pair, document id, text hash and number of its first visible line."""
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.filter(F.split(text_col, "\n", -1), lambda line: line.rlike(VISIBLE)).alias("lines"))
    parts = [f"lines[i + {k}]" for k in range(width)]
    listed = ", ".join(parts)
    return (
        lines.where(F.size("lines") >= width)
        .select("id", "text_hash", F.explode(F.expr(
            f"transform(sequence(0, size(lines) - {width}), i -> named_struct("
            f"'a', xxhash64({listed}), 'b', hash({listed}), 'at', i))")).alias("w"))
        .select("id", "text_hash", "w.a", "w.b", "w.at")
    )


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     width: int = LINES_PER_WINDOW) -> DataFrame:
    """Later occurrences per document: (id, text_hash, starts), ``starts`` sorted numbers of visible lines.

    A window that overlaps its own first occurrence does not count, so that the
    first occurrence stays whole.
    """
    windows = _windows(docs, id_col, text_col, width)
    place = F.struct("id", "text_hash", "at")
    # a table of its own, so that the join can split a window that very many documents share
    firsts = checkpointed(windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                          .where(F.col("first") != F.col("last")).select("a", "b", "first"))
    same_text = F.col("id").eqNullSafe(F.col("first.id")) & (
        F.col("text_hash") == F.col("first.text_hash"))
    return (
        windows.join(firsts, ["a", "b"])
        .where(~same_text | (F.col("at") >= F.col("first.at") + width))
        .groupBy("id", "text_hash")
        .agg(F.array_sort(F.collect_set("at")).alias("starts"))
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        width: int = LINES_PER_WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text_col``, plus two counts.

    Adds ``lines_before`` and ``lines_removed``.  A null text stays null with
    zero lines.  Texts of fewer than ``width`` visible lines never change.  Rows with
    the same id and text are one document and come out alike.  A text whose visible
    lines all go becomes ''.
    """
    found = repeated_windows(docs, id_col, text_col, width)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"),
                       F.xxhash64(text_col).alias("doc_hash"))
    joined = rows.join(found, rows.doc.eqNullSafe(found.id) & (rows.doc_hash == found.text_hash),
                       "left").select("row", "starts", F.split(F.col("row")[text_col], "\n", -1)
                                      .alias("lines"))
    # each step is bound once by a lambda, so that filters on the result copy no nested steps
    shown = f"filter(sequence(0, size(lines) - 1), i -> lines[i] rlike r'{VISIBLE}')"
    cuts = (f"transform(array({shown}), shown -> transform(starts, s -> named_struct("
            f"'start', shown[s], 'end', shown[s + {width - 1}] + 1)))[0]")
    # what lies between one covered window and the next
    left = (f"transform(array({cuts}), cuts -> flatten(transform(sequence(0, size(cuts)), j -> slice(lines, "
            "if(j = 0, 0, cuts[greatest(j - 1, 0)].end) + 1, greatest(0, "
            "if(j = size(cuts), size(lines), cuts[least(j, size(cuts) - 1)].start) - "
            "if(j = 0, 0, cuts[greatest(j - 1, 0)].end))))))[0]")
    kept = F.expr(f"transform(array({left}), part -> if(exists(part, line -> line rlike r'{VISIBLE}'), "
                  "part, slice(part, 1, 0)))[0]")
    parts = joined.select("row", F.size(F.coalesce("lines", F.array())).alias("before"),
                          F.when(F.col("starts").isNotNull(), kept).alias("kept"))
    columns = [F.when(F.col("kept").isNull(), F.col("row")[text_col])
               .otherwise(F.concat_ws("\n", "kept")).alias(c) if c == text_col
               else F.col("row")[c].alias(c)
               for c in docs.columns if c not in ("lines_before", "lines_removed")]
    return parts.select(
        *columns, F.col("before").cast("long").alias("lines_before"),
        F.when(F.col("kept").isNull(), 0).otherwise(F.col("before") - F.size("kept"))
        .cast("long").alias("lines_removed"))
