"""Find benchmark items that occur in documents, also with a few characters changed.

An item of n characters may differ from the document in up to ``n * error_share``
single-character edits.  It is cut into one piece more than that, so at least one
piece of any such occurrence is unchanged.  One automaton finds the pieces of many
items in a single scan of each document; around each hit, a bit-parallel edit
distance then decides.  A short item must occur unchanged, and not as a part of longer
words or numbers.

The benchmark is read in blocks of bounded size, and each block takes one pass over
the documents, so neither side is ever gathered whole.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Scripts that put no space between words: Thai to Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf"
                      "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def normalise(text: str) -> str:
    """Lower-case text with single spaces, so that case and layout do not count as edits."""
    return " ".join(text.lower().split())


def joined(before: str, after: str) -> bool:
    """Whether two neighbouring characters belong to one word or number; '' stands for an end of the text."""
    return all(c and unicodedata.category(c)[0] in "LMN" and not UNSPACED.match(c) for c in (before, after))


def symbol_masks(item: str) -> dict[str, int]:
    """For each character of ``item``, its positions as bits."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def least_distance(masks: dict[str, int], length: int, window: str) -> int:
    """Fewest edits that turn an item into some substring of ``window`` (Myers' bit vectors)."""
    full, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, distance = full, 0, length
    best = length
    for c in window:
        equal = masks.get(c, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(horizontal | plus)
        down = plus & horizontal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
            if distance < best:
                best = distance
        up, down = up << 1, down << 1
        plus = (down | ~(vertical | up)) & full
        minus = up & vertical & full
    return best


class ItemFinder:
    """Finds the items of one block in a text; those under ``exact_under`` characters only unchanged."""

    def __init__(self, items: list[tuple[int, str]], error_share: float, exact_under: int):
        self.exact_under = exact_under
        self.items = [(number, text, int(len(text) * error_share) if len(text) >= exact_under else 0,
                       symbol_masks(text)) for number, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for at, (_, text, budget, _) in enumerate(self.items):
            n = budget + 1
            for i in range(n):
                start, end = i * len(text) // n, (i + 1) * len(text) // n
                pieces.setdefault(text[start:end], []).append((at, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Number of edits per item that occurs in ``text`` (normalised), keyed by item id."""
        found: dict[int, int] = {}
        tried = set()
        for last, places in self.automaton.iter(text):
            for at, end in places:
                number, item, budget, masks = self.items[at]
                start = last + 1 - end
                if found.get(number) == 0 or (at, start) in tried:
                    continue
                if len(item) < self.exact_under:  # its only piece is the whole item
                    if not joined(text[start - 1:start], item[0]) and not joined(item[-1], text[last + 1:last + 2]):
                        found[number] = 0
                    continue
                tried.add((at, start))
                window = text[max(0, start - budget):start + len(item) + budget]
                edits = least_distance(masks, len(item), window)
                if edits <= budget and edits < found.get(number, budget + 1):
                    found[number] = edits
        return found


def _blocks(rows: Iterable, size: int) -> Iterator[list[tuple[int, str]]]:
    block, held = [], 0
    for row in rows:
        if block and held + len(row.text) > size:
            yield block
            block, held = [], 0
        block.append((row.item, row.text))
        held += len(row.text)
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", error_share: float = 0.07,
               exact_under: int = 40, block_chars: int = 4_000_000) -> DataFrame:
    """One row per document and benchmark item found in it: (doc_id, item_id, edits).

    Case and white space do not count.  Items under ``exact_under`` characters must occur
    unchanged, as whole words where the script separates words.  Null texts and items
    without any letter or digit take no part.  Repeated
    documents each get their rows; repeated items count once.  ``block_chars`` bounds
    the benchmark text held in memory at a time.
    """
    out = (f"{id_col} {docs.schema[id_col].dataType.simpleString()}, "
           f"{item_col} {benchmark.schema[item_col].dataType.simpleString()}, edits long")
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"),
                                                           F.col(text_col).alias("text"))
    items = (benchmark.where(F.col(item_text_col).isNotNull())
             .select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct())

    def search(block: list[tuple[int, str]]) -> DataFrame:
        def scan(batches):
            finder = ItemFinder(block, error_share, exact_under)
            for batch in batches:
                rows = [(doc, item, edits) for doc, text in zip(batch["id"], batch["text"])
                        for item, edits in finder.find(normalise(text)).items()]
                yield pd.DataFrame(rows, columns=[id_col, item_col, "edits"])
        return texts.mapInPandas(scan, out)

    def normalised():
        for row in items.toLocalIterator():
            text = normalise(row.text)
            if any(c.isalnum() for c in text):
                yield type(row)(item=row.item, text=text)

    found = [search(block) for block in _blocks(normalised(), block_chars)]
    if not found:
        return docs.sparkSession.createDataFrame([], out)
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      **options) -> DataFrame:
    """The documents in which no benchmark item occurs; rows with a null id are kept."""
    leaks = find_leaks(docs, benchmark, id_col, **options)
    return docs.join(leaks.select(id_col).distinct(), id_col, "left_anti")
