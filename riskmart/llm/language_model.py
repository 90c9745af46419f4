"""Score texts with a word n-gram model held as a weighted backoff automaton.

States are contexts, arcs are words with a log-probability, and a failure arc leads
from a context to the next shorter one at the cost of its backoff weight.  Scoring
reads a text once from left to right and carries the state along.

The model keeps every n-gram of the training texts, so it grows with them and no
machine holds it whole.  Texts are dealt into blocks by id.  Each block sends the
codes of its distinct n-grams, cut into shards by code, to be totalled over all
blocks, and gets back the totals in the same order.  These make up the part of the
automaton that the block's texts can reach.  An n-gram reaches its shard once from
each block however often it occurs, so frequent ones weigh no more than rare ones.

Words are told apart by 63-bit codes.  Longer n-grams have codes a fixed number of bits
longer than it takes to number the corpus's characters.  So at any size fewer than one
in ``2 ** SPARE_BITS`` shares its code, and hence its count, with another one.
"""

from __future__ import annotations

from array import array

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed

#: The end of a text; no word can be empty.
END = b""
#: Codes from here on are words, lower ones longer n-grams.
WORDS = 2 ** 63
#: Bits of a longer n-gram's code beyond those that number the corpus's characters.
SPARE_BITS = 12


def tokens(text: str | None) -> list[bytes]:
    """A text's words, split at ASCII white space with A-Z lower-cased, and one end token."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(END)
    return words


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Grams:
    """Codes of the n-grams that end at each token of some texts.

    Each text is preceded by an end token at place 0, which opens its context.
    """

    def __init__(self, texts: list[str | None], order: int, bits: int):
        numbers, flat, lengths = Numbers(), array("q"), []
        for text in texts:
            found = [END, *tokens(text)]
            flat.extend(map(numbers.__getitem__, found))
            lengths.append(len(found))
        hashes = np.array([xxhash.xxh64_intdigest(word) for word in numbers], dtype=np.uint64)
        words = hashes = hashes[np.frombuffer(flat, dtype=np.int64)]
        self.text = np.repeat(np.arange(len(lengths)), lengths)
        self.place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.codes = [words | np.uint64(WORDS)]
        for _ in range(order - 1):
            longer = np.zeros_like(words)
            longer[1:] = mixed(hashes[:-1], words[1:])
            hashes = longer
            self.codes.append(longer >> np.uint64(64 - bits))

    def chosen(self, tokens: np.ndarray) -> np.ndarray:
        """Codes of all n-grams that end at the chosen tokens and lie within their text."""
        return np.concatenate([codes[tokens & (self.place >= n)] for n, codes in enumerate(self.codes)])

    def counts(self, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct codes, sorted, and how often each occurs in the learned texts."""
        distinct, _ = np.unique(self.chosen(self.place > 0), return_counts=True)  # sorts faster than without
        codes, found = np.unique(self.chosen((self.place > 0) & learned[self.text]), return_counts=True)
        counts = np.zeros(len(distinct), dtype=np.int64)
        counts[np.searchsorted(distinct, codes)] = found
        return distinct, counts

    def looked_up(self, totals: np.ndarray) -> list[np.ndarray]:
        """Per order, the total of the n-gram that ends at each token; ``totals`` go by sorted code."""
        _, numbered = np.unique(self.chosen(self.place >= 0), return_inverse=True)
        found, start = [], 0
        for n in range(len(self.codes)):
            inside = self.place >= n
            seen = np.zeros(len(inside), dtype=np.int64)
            seen[inside] = totals[numbered[start:start + inside.sum()]]
            start += inside.sum()
            found.append(seen)
        return found


def packed(numbers: np.ndarray) -> bytes:
    """8-byte numbers with all first bytes first, then all second ones, so that high zeros compress away."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1).T).view(kind).ravel()


def squeezed(text_col: str) -> Column:
    """Texts in about half the bytes; a shuffle's own fast compression hardly shortens natural language."""
    @F.pandas_udf("binary")
    def squeeze(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: zstandard.compress(text.encode("utf-8", "surrogatepass"), 1))
    return squeeze(text_col)


def unsqueezed(texts: pd.Series) -> list[str]:
    return [zstandard.decompress(text).decode("utf-8", "surrogatepass") for text in texts]


def mixed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One code for a context's code and a word's hash."""
    code = (context ^ context >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + word
    code = (code ^ code >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return code ^ code >> np.uint64(32)


class Automaton:
    """The part of the model that some texts can reach.

    An n-gram seen c times after a context seen n times has probability
    (c + strength * p) / (n + strength), where p is the word's probability in the next
    shorter context.  A word never seen there has c = 0, which is what the failure arc
    gives.  So the probabilities of all words add up to one in every state.

    The arc that a token takes from a state of n words is the n-gram of n + 1 words that
    ends at the token.  So all arcs are looked up at once, before the texts are read.
    """

    def __init__(self, grams: Grams, seen: list[np.ndarray], word_log: np.ndarray, strength: float):
        self.arcs = [word_log]  # per length of the state, each token's arc; NaN if there is none
        self.fails = [np.zeros(len(word_log))]  # per length, the failure arc of the state before each token
        p = 10 ** word_log
        for n in range(1, len(seen)):
            context = np.r_[0, seen[n - 1][:-1]]
            p = np.where(grams.place >= n, (seen[n] + strength * p) / (context + strength), p)
            self.arcs.append(np.where(seen[n] > 0, np.log10(p), np.nan))
            self.fails.append(np.log10(strength / (context + strength)))

    def score(self, start: int, end: int) -> float:
        """Log10 probability of the text whose opening end token stands at ``start``."""
        arcs = zip(*[a[start + 1:end].tolist() for a in self.arcs])
        fails = zip(*[f[start + 1:end].tolist() for f in self.fails])
        longest = len(self.arcs) - 1
        state, total = 1, 0.0  # a state is the number of last words that it remembers
        for arc, fail in zip(arcs, fails):
            while state and arc[state] != arc[state]:
                total += fail[state]
                state -= 1
            total += arc[state]
            if state < longest:
                state += 1
        return total


def word_logs(counts: np.ndarray, total: int, distinct: int, discount: float) -> np.ndarray:
    """Log10 probabilities of words seen ``counts`` times; unseen words share one class.

    Each seen word gives up ``discount`` of its count, and the sum of that goes to the
    class of unseen words.
    """
    unseen = max(discount * distinct, 0.5)
    return np.log10(np.where(counts > 0, counts - discount, unseen) / (total - discount * distinct + unseen))


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Totals of one shard's n-grams over all blocks, in the order in which each block sent them.

    The first row also bears the shard's number of tokens, of distinct words, and of
    words seen once and twice.
    """
    codes = [np.cumsum(unpacked(part, np.uint64), dtype=np.uint64) for part in rows["codes"]]
    counts = np.concatenate([unpacked(part, np.int64) for part in rows["counts"]])
    distinct, numbered = np.unique(np.concatenate(codes), return_inverse=True)
    totals = np.bincount(numbered, weights=counts).astype(np.int64)
    words = totals[distinct >= WORDS]
    parts = np.split(totals[numbered], np.cumsum([len(part) for part in codes])[:-1])
    out = rows[["block", "shard"]].assign(totals=[packed(part) for part in parts])
    for name, n in [("tokens", words.sum()), ("distinct", (words > 0).sum()),
                    ("once", (words == 1).sum()), ("twice", (words == 2).sum())]:
        out[name] = [int(n)] + [0] * (len(out) - 1)
    return out


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = 3, strength: float = 8.0, block_chars: int = 8_000_000) -> DataFrame:
    """Score every text with a model learned from the rows where ``learn`` is true.

    Returns ``id_col``, ``learned`` (whether the model saw the row), ``n_tokens``,
    ``n_known`` (tokens the model saw), ``train_tokens``, ``base_score`` (add-half
    unigram) and ``score``, both log10 probabilities of the whole text, its end
    included.  A null text counts as empty; so does a null ``learn`` as false.
    Repeated rows are scored, and learned from, each on their own.  Without rows to
    learn from, every token is unseen.  ``strength`` is the number of occurrences of a
    context that weigh as much as the next shorter one.  ``block_chars`` is the mean
    text of a block, which one task scores; a longer text makes its block longer.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learned"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 1
    n_blocks, bits = -(-chars // block_chars), chars.bit_length() + SPARE_BITS
    blocks = rows.select("id", squeezed("text").alias("text"), "learned",
                         F.pmod(F.xxhash64("id", F.length("text")), F.lit(n_blocks)).alias("block"))
    bounds = np.array([2 ** bits * i // n_blocks for i in range(1, n_blocks)]
                      + [WORDS + WORDS * i // n_blocks for i in range(n_blocks)], dtype=np.uint64)

    def count(texts: pd.DataFrame) -> pd.DataFrame:
        codes, counts = Grams(unsqueezed(texts["text"]), order, bits).counts(texts["learned"].to_numpy(dtype=bool))
        cuts = np.searchsorted(codes, bounds)
        parts = [(packed(np.diff(part, prepend=np.uint64(0))), packed(n), texts["block"].iloc[0], shard)
                 for shard, (part, n) in enumerate(zip(np.split(codes, cuts), np.split(counts, cuts))) if len(part)]
        return pd.DataFrame(parts, columns=["codes", "counts", "block", "shard"])

    sent = blocks.groupBy("block").applyInPandas(count, "codes binary, counts binary, block long, shard long")
    totals = checkpointed(sent.groupBy("shard").applyInPandas(
        add_up, "block long, shard long, totals binary, tokens long, distinct long, once long, twice long"))
    sums = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct", "once", "twice")]).first()
    total, distinct_words, once, twice = (int(x) for x in sums)
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def score(texts: pd.DataFrame, returned: pd.DataFrame) -> pd.DataFrame:
        grams = Grams(unsqueezed(texts["text"]), order, bits)
        token = grams.place > 0
        seen = grams.looked_up(np.concatenate(
            [unpacked(part, np.int64) for part in returned.sort_values("shard")["totals"]]))
        model = Automaton(grams, seen, word_logs(seen[0], total, distinct_words, discount), strength)
        base = np.log10((seen[0] + 0.5) / (total + 0.5 * (distinct_words + 1)))
        text, starts = grams.text[token], np.flatnonzero(~token).tolist() + [len(token)]
        return pd.DataFrame({
            "id": texts["id"], "learned": texts["learned"], "n_tokens": np.bincount(text),
            "n_known": np.bincount(text, weights=seen[0][token] > 0).astype(np.int64), "train_tokens": total,
            "base_score": np.bincount(text, weights=base[token]),
            "score": [model.score(a, b) for a, b in zip(starts, starts[1:])]})

    kind = docs.schema[id_col].dataType.simpleString()
    return (blocks.groupBy("block").cogroup(totals.select("block", "shard", "totals").groupBy("block")).applyInPandas(
        score, f"id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
        .withColumnRenamed("id", id_col))
