"""Hard negatives, the Jaccard join and importance resampling against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmart.llm import hard_negatives, importance_sampling, jaccard_join
from tests.llm.test_dedup import prose


def slow_negatives(rows, every, k=5, percent=80):
    whole = {i: (label, [int(np.floor(x * 256)) for x in v]) for i, label, v in rows}
    for a in whole:
        if a % every:
            continue
        label, own = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, of) for i, (of, v) in whole.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [(n, i) for n, i, of in scored if of != label and percent * -p <= 100 * -n <= 100 * -p][:k]
            yield from ((a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1))


@pytest.mark.parametrize("spread", [0.05, 0.6])  # tight clusters leave out subtrees, loose ones do not
def test_hard_negatives_match_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 600)
    monkeypatch.setattr(hard_negatives, "LEAF_SAMPLE", 30)
    monkeypatch.setattr(hard_negatives, "PROBE", 8)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 8))
    rows = [(i, int(rng.integers(4)), (centres[i % 9] + rng.normal(size=8) * spread).tolist()) for i in range(1500)]
    rows += [(i, i % 3, rows[7][2]) for i in range(2000, 2300)]                       # one very common vector
    rows += [(3000, 1, [0.0] * 8), (3020, 1, [1.0]), (3040, 9, [1.0] * 8), (3060, 2, [-1.0] * 8)]
    odd = [(4000, None, [1.0] * 8), (4020, 1, None), (4040, 1, [None] * 8), (4060, 1, [float("nan")] * 8),
           (4080, 1, [float("inf")] * 8), (None, 1, [1.0] * 8), rows[0]]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<float>, id string")
    rows = [(i, label, np.float32(v).tolist()) for i, label, v in rows]
    expected = set(slow_negatives(rows, 20))
    for block in (1_000_000, 160):
        found = hard_negatives.mine_hard_negatives(df, F.col("id") % 20 == 0, block_values=block).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_hard_negatives_of_nothing(spark):
    df = spark.createDataFrame([(1, 1, [1.0]), (2, 1, [])], "vec_id long, label int, embedding array<double>")
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("id") == 1).count() == 0
    assert hard_negatives.mine_hard_negatives(df, F.col("id") == 5).count() == 0
    assert hard_negatives.mine_hard_negatives(df, F.col("id") == 2).count() == 0


def test_far_subtrees_are_left_out():
    rng = np.random.default_rng(6)
    points = np.concatenate([c + rng.normal(size=(300, 4)) * 0.01 for c in np.eye(4) * 100])
    tree = hard_negatives.Tree(rng.permutation(points), float((points ** 2).sum(axis=1).max()))
    leaves = tree.leaves(points)
    for leaf in set(leaves.tolist()):
        tree.widen(leaf, points[leaves == leaf])
    one = np.array([0])
    windows = hard_negatives.Windows(tree, one, one, points[:1], one, np.array([9000.0]), np.array([1e5]), False, 5)
    reached = {leaf for leaf in set(leaves.tolist()) if len(windows.reaching(leaf))}
    assert reached == set(leaves[:300].tolist()) and len(reached) < len(set(leaves.tolist()))


def slow_groups(docs: dict[int, str | None], width=5, percent=80):
    sets = {}
    for doc, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    low = {doc: doc for doc in docs}

    def root(x):
        while low[x] != x:
            x = low[x]
        return x
    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                low[y] = x
    return {(doc, len(sets[doc]), root(doc)) for doc in docs}


def changed(rng: random.Random, text: str, n: int) -> str:
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = prose(rng, 1) + "x"
    return " ".join(words)


@pytest.mark.parametrize("common", [256, 6])
def test_jaccard_groups_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(jaccard_join, "COMMON", common)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 2000)
    rng = random.Random(3)
    docs = {i: prose(rng, rng.randrange(3, 200)) for i in range(150)}
    for i in range(150, 400):  # near copies around the limit, in groups of different sizes
        docs[i] = changed(rng, docs[i % 12 if i % 3 else i % 50], rng.randrange(5))
    licence = prose(rng, 60)
    docs |= {i: f"{licence} {prose(rng, rng.randrange(5, 90))}" for i in range(400, 460)}
    docs |= {500: None, 501: "", 502: " \n", 503: "One two", 504: "one\ttwo", 505: "one two three", 506: "É a b c d",
             507: "é a b c d", 508: docs[3].upper(), 509: "same " * 300, 510: "same " * 9}
    rows = [(i, t, "x", 1) for i, t in docs.items()]
    df = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, id string, n int")
    found = jaccard_join.similar_texts(df).collect()
    assert {tuple(r) for r in found} == slow_groups(docs) and len(found) == len(docs) + 3


def test_jaccard_groups_of_odd_rows(spark):
    text = "one two three four five six"
    df = spark.createDataFrame([(None, text), (7, text), (9, text), (7, "other words"), (None, None)],
                               "doc_id long, text string")
    found = Counter(tuple(r) for r in jaccard_join.similar_texts(df).collect())
    assert found == Counter([(None, 2, 7), (7, 2, 7), (9, 2, 7), (7, 1, 7), (None, 0, None)])
    assert jaccard_join.similar_texts(df.limit(0)).count() == 0


def slow_resample(docs, target, percent, least, most_words, buckets, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]
    corpus = Counter(b for t in docs.values() for b in features(t)[1])
    aim = Counter(b for t in target for b in features(t)[1])
    total, wanted, out, fit = sum(corpus.values()), sum(aim.values()), {}, []
    for doc, text in docs.items():
        n_words, found = features(text)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * (total + buckets) / ((corpus[b] + 1) * (wanted + buckets))))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [doc, len(found), weight, score, None]
        if n_words >= least:
            fit.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(fit)[:percent * len(fit) // 100], 1):
        out[doc][4] = rank
    return {tuple(r) for r in out.values()}


@pytest.mark.parametrize("most_words", [1, 3])
def test_resampling_matches_brute_force(spark, monkeypatch, most_words):
    monkeypatch.setattr(importance_sampling, "SLICE_BYTES", 3000)
    rng = random.Random(4)
    docs = {i: prose(rng, rng.randrange(60)).title() for i in range(900)}
    docs |= {1000: None, 1001: "", 1002: " .,!", 1003: "Größe-ÉTÉ 12\x00a_b日本 " * 9, 1004: "word " * 5000}
    target = [docs[5], docs[6], "Größe", None, ""]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, weight int")
    aim = spark.createDataFrame([(t, t) for t in target], "text string, id string")
    options = {"percent": 10, "least_words": 20, "max_words": most_words, "buckets": 500, "seed": 7}
    found = importance_sampling.resample(df, aim, **options).collect()
    assert {tuple(r) for r in found} == slow_resample(docs, target, *options.values()) and len(found) == len(docs)
    drawn = importance_sampling.drawn_documents(df, aim, **options)
    assert drawn.columns == df.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in found if r["rank"]}


def test_resampling_of_odd_rows(spark):
    text = "word " * 30
    df = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    found = importance_sampling.resample(df, df.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3]
    assert [r.score for r in found if r.doc_id is None] == [None]
    assert importance_sampling.resample(df.limit(0), df).count() == 0
