"""Sample SentencePiece segmentations reproducibly, and decode them without loss.

A text's segmentations are the paths through the lattice of its pieces.  Forward
filtering adds up the weights of all paths to each character; backward sampling then
draws a path from the end, each piece in proportion to the weight of the paths that
it closes.  No piece reaches over a word's start, so each word has a lattice of its
own and equal words share it.  The random numbers come from the row's key and the
character's position alone: a row is segmented alike on any cluster, in any run.

Characters that the vocabulary lacks become byte pieces, as does a literal word mark
(U+2581), which would otherwise decode to a space.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmart.llm.batches import slices

WORD_MARK = "▁"
WORDS = re.compile(r"\n| *[^ \n]+| +")
WHOLE = re.compile(r"[\s\S]+")


class Vocabulary:
    """Pieces with a sampling weight each; small enough to travel with the tasks."""

    def __init__(self, model_file: str, smoothing: float = 1.0):
        """Weights fall with a piece's rank r by score as (r + 1) ** -smoothing.

        Merge-based models score pieces by rank only; frequencies in text fall about
        inversely with rank.  A lower ``smoothing`` gives more varied segmentations.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        usual = [i for i in range(model.vocab_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ranks = {i: r for r, i in enumerate(sorted(usual, key=lambda i: (-model.get_score(i), i)))}
        self.pieces = {model.id_to_piece(i).replace(WORD_MARK, " "): (i, (ranks[i] + 1.0) ** -smoothing)
                       for i in usual}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.size = model.vocab_size()
        self.least = min(w for _, w in self.pieces.values())
        split = all(re.fullmatch(r" *[^ \n]*", p) for p in self.pieces)
        self.words = WORDS if split else WHOLE
        self.raw = [b""] * self.size
        for piece, (i, _) in self.pieces.items():
            self.raw[i] = piece.encode()
        for b, i in enumerate(self.byte_ids.tolist()):
            self.raw[i] = bytes([b])
        self._grow_tree()

    def _grow_tree(self) -> None:
        """Prefix tree of the pieces: sorted edges (node, character), and the piece at each node."""
        nodes, edges = {"": 0}, {}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                node = nodes.setdefault(piece[:end], len(nodes))
                edges[nodes[piece[:end - 1]] << 21 | ord(piece[end - 1])] = node
        self.edges = np.array(sorted(edges), dtype=np.int64)
        self.children = np.array([edges[e] for e in self.edges.tolist()], dtype=np.int64)
        self.node_ids = np.full(len(nodes), -1, dtype=np.int32)
        self.node_logs = np.zeros(len(nodes))
        for piece, (i, weight) in self.pieces.items():
            self.node_ids[nodes[piece]], self.node_logs[nodes[piece]] = i, np.log(weight)

    def occurrences(self, chars: np.ndarray, word_ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces in the words: (last character, length, id, log weight), by last character.

        Walks down the tree from every character at once; ``word_ends`` says where the
        word of each character ends.
        """
        start, node, found = np.arange(len(chars)), np.zeros(len(chars), np.int64), []
        spelled = np.zeros(len(chars), dtype=bool)
        length = 0
        while len(start):
            wanted = node << 21 | chars[start + length]
            at = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            hit = self.edges[at] == wanted
            start, node, length = start[hit], self.children[at[hit]], length + 1
            ids = self.node_ids[node]
            whole = ids >= 0
            found.append((start[whole] + length - 1, np.full(whole.sum(), length), ids[whole],
                          self.node_logs[node[whole]]))
            if length == 1:
                spelled[start[whole]] = True
            on = start + length < word_ends[start]
            start, node = start[on], node[on]
        rest = np.flatnonzero(~spelled)  # characters without a piece become bytes
        found.append((rest, np.ones(len(rest), np.int64), self.size + chars[rest],
                      np.full(len(rest), np.log(self.least))))
        last, lengths, ids, logs = map(np.concatenate, zip(*found))
        order = np.argsort(last, kind="stable")
        return last[order], lengths[order], ids[order], logs[order]


class Lattices:
    """Word lattices in flat arrays: for each character of each word, the pieces that may end there."""

    #: Start anew once the words hold so many characters, to bound memory.
    MOST_CHARS = 2_000_000

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.nodes = 0
        self.first = np.empty(0, np.int64)       # a word's first node
        self.opening = np.empty(0, np.int64)     # a node's first piece
        self.cumulated = np.empty(0, np.float64)  # node number plus share of paths up to this piece
        self.lengths = np.empty(0, np.int32)
        self.ids = np.empty(0, np.int32)

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word, adding the lattices of new ones."""
        if self.nodes > self.MOST_CHARS:
            self.clear()
        known, before = self.known, len(self.known)
        numbers = np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64)
        if len(known) > before:
            self._add(list(known)[before:])
        return numbers

    def drawn(self, nodes: np.ndarray, aims: np.ndarray) -> np.ndarray:
        """Each node's first piece up to which the cumulated share exceeds ``aims``."""
        pieces = self.opening[nodes]
        short = np.flatnonzero(self.cumulated[pieces] <= aims)
        while len(short):  # a node has few pieces
            pieces[short] += 1
            short = short[self.cumulated[pieces[short]] <= aims[short]]
        return pieces

    def _add(self, words: list[str]) -> None:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        place = np.arange(len(chars)) - np.repeat(ends - sizes, sizes)
        last, lengths, ids, logs = self.vocabulary.occurrences(chars, np.repeat(ends, sizes))
        opening = np.searchsorted(last, np.arange(len(chars)))  # each character closes one piece at least

        # forward filtering: all words advance by one character at a time
        paths = np.zeros(len(chars) + 1)  # log weight of all paths; the extra place is a word's start
        before = np.where(place[last] >= lengths, last - lengths, len(chars))
        order = np.argsort(place[last], kind="stable")
        steps = np.searchsorted(place[last][order], np.arange(place.max() + 2))
        for a, b in zip(steps, steps[1:]):
            part = order[a:b]
            node = last[part]
            first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            weights = paths[before[part]] + logs[part]
            most = np.maximum.reduceat(weights, first)
            sizes_here = np.diff(np.r_[first, len(part)])
            total = np.add.reduceat(np.exp(weights - np.repeat(most, sizes_here)), first)
            paths[node[first]] = most + np.log(total)

        share = np.cumsum(np.exp(paths[before] + logs - paths[last]))
        share -= np.r_[0, share][opening][last]
        share[np.r_[opening[1:], len(last)] - 1] = 1
        self.first = np.concatenate([self.first, self.nodes + ends - sizes])
        self.opening = np.concatenate([self.opening, len(self.ids) + opening])
        self.cumulated = np.concatenate([self.cumulated, self.nodes + last + share])
        self.lengths = np.concatenate([self.lengths, lengths.astype(np.int32)])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.nodes += len(chars)


def uniform(seeds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number in [0, 1) for each (seed, place), by a 64-bit mixing function."""
    x = seeds + (places.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(20)) * 2.0 ** -44


def sample_pieces(lattices: Lattices, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
    """Piece ids of one sampled segmentation per text."""
    split = lattices.vocabulary.words.findall
    lists = [split(" " + t) if t else [] for t in texts]
    words = [w for found in lists for w in found]
    numbers = lattices.numbers(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)                     # place of each word's last character, from 1
    text_ends = np.array([0] + [len(t) + 1 if t else 0 for t in texts]).cumsum()
    of_text = np.repeat(np.arange(len(texts)), [len(found) for found in lists])
    seed, shift = seeds[of_text], text_ends[of_text]
    out = np.full(int(text_ends[-1]) + 1, -1, np.int32)
    left, node, place = sizes, lattices.first[numbers] + sizes - 1, ends
    while len(left):
        aim = np.minimum(node + uniform(seed, place - shift), np.nextafter(node + 1.0, 0))
        drawn = lattices.drawn(node, aim)
        out[place] = lattices.ids[drawn]
        step = lattices.lengths[drawn]
        on = left > step
        left, node, place = (left - step)[on], (node - step)[on], (place - step)[on]
        seed, shift = seed[on], shift[on]
    return [_with_bytes(lattices.vocabulary, out[a + 1:b + 1]) for a, b in zip(text_ends, text_ends[1:])]


def _with_bytes(vocabulary: Vocabulary, placed: np.ndarray) -> np.ndarray:
    """The pieces in order, with characters outside the vocabulary spelled as bytes."""
    ids = placed[placed >= 0]
    unknown = np.flatnonzero(ids >= vocabulary.size)
    if not len(unknown):
        return ids
    spelled = [vocabulary.byte_ids[list(chr(i - vocabulary.size).encode("utf-8", "surrogatepass"))]
               for i in ids[unknown].tolist()]
    parts = np.split(ids, np.sort(np.r_[unknown, unknown + 1]))
    parts[1::2] = spelled
    return np.concatenate(parts).astype(np.int32)


def encode(text: Column, key: Column, vocabulary: Vocabulary) -> Column:
    """Piece ids of a sampled segmentation of ``text``, seeded by ``key`` (any type).

    A null text gives null and an empty one an empty list.  Rows with equal keys and
    texts get equal pieces.
    """
    @F.arrow_udf("array<int>")
    def sample(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return _sampled(vocabulary, texts, seeds)
    # equal rows do get equal pieces; the mark keeps Spark from sampling again for every use of the column
    return sample.asNondeterministic()(text, F.xxhash64(key))


def encode_and_compare(text: Column, key: Column, vocabulary: Vocabulary) -> Column:
    """A struct of ``encode``'s ``pieces``, and ``lossless``: whether they decode to the very text.

    Does both in one pass, so that a task needs one Python process and the decoded texts
    do not travel.  A null text has null pieces and is lossless.
    """
    @F.arrow_udf("pieces array<int>, lossless boolean")
    def sample(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        pieces = _sampled(vocabulary, texts, seeds)
        values, offsets, raw = pieces.values.to_numpy(zero_copy_only=False), pieces.offsets.to_numpy(), vocabulary.raw
        lossless = [not given.is_valid or _spelled(raw, values[a:b]) == given.as_buffer()
                    for given, a, b in zip(texts, offsets, offsets[1:])]
        return pa.StructArray.from_arrays([pieces, pa.array(lossless)], ["pieces", "lossless"])
    return sample.asNondeterministic()(text, F.xxhash64(key))


def _sampled(vocabulary: Vocabulary, texts: pa.Array, seeds: pa.Array) -> pa.Array:
    """Piece ids per text, worked out in slices of the batch."""
    lattices, parts, done = _lattices(vocabulary), [np.empty(0, np.int32)], 0
    sizes, seeds = [0], seeds.to_numpy(zero_copy_only=False).view(np.uint64)
    for part in slices(text.as_py() for text in texts):
        found = sample_pieces(lattices, part, seeds[done:done + len(part)])
        sizes += map(len, found)
        parts += found
        done += len(part)
    ids = np.concatenate(parts).astype(np.int32, copy=False)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(ids), mask=texts.is_null())


def _spelled(raw: list[bytes], ids: np.ndarray) -> bytes:
    """The text of piece ids in UTF-8, without the space that encoding puts in front."""
    return b"".join([raw[i] for i in ids.tolist()])[1:]


def _lattices(vocabulary: Vocabulary) -> Lattices:
    """The lattices of this task's vocabulary, kept from one batch to the next."""
    if not hasattr(vocabulary, "lattices"):
        vocabulary.lattices = Lattices(vocabulary)
    return vocabulary.lattices


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of a list of piece ids; null for null."""
    raw = vocabulary.raw

    @F.arrow_udf("string")
    def join(lists: pa.Array) -> pa.Array:
        values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        texts = [None if missing else _spelled(raw, values[a:b])
                 for a, b, missing in zip(offsets, offsets[1:], lists.is_null().to_pylist())]
        return pa.array(texts, pa.binary()).cast(pa.string())
    return join(ids)
