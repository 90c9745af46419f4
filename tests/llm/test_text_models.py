"""Language profiles, language-model scores and sampled pieces."""

from __future__ import annotations

import collections
import math
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from riskmart.llm import language_id, language_model, piece_sampling
from riskmart.llm.jobs import PIECE_MODEL, document_languages


def test_held_out_languages(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held_out = document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    right, n = held_out.agg(F.count_if(F.col("lang_pred") == F.col("lang")), F.count("*")).first()
    assert n > 100 and right / n > 0.97


def test_languages_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "", "fr"),
            (5, "123 !?", "en"), (6, "the dog " * 20_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    profiles = language_id.learn_profiles(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(docs, profiles).collect()}
    assert [got[i][0] for i in range(1, 7)] == ["en", "fr", "und", "und", "und", "en"]
    assert got[3][1] == 0 and all(0 <= score <= 1 for _, score in got.values())
    assert language_id.learn_profiles(docs.limit(0)) == {}
    assert language_id.identify_languages(docs, {}).where("lang_pred != 'und'").count() == 0


def slow_model(texts: list[str], order: int, strength: float):
    """Probability of a word after a context by the same smoothing, written as a recursion."""
    grams = collections.Counter()
    for text in texts:
        words = [b"", *language_model.tokens(text)]
        # contexts start with the end of the text before, which is no token of this one
        grams.update(tuple(words[i - n:i + 1]) for i in range(1, len(words)) for n in range(min(i + 1, order)))
    single = {g[0]: c for g, c in grams.items() if len(g) == 1}
    once, twice = (sum(c == k for c in single.values()) for k in (1, 2))
    d = once / (once + 2 * twice) if once and twice else 0.5
    unseen = max(d * len(single), .5)

    def p(word, context):
        if not context:
            return (single[word] - d if word in single else unseen) / (
                sum(single.values()) - d * len(single) + unseen)
        return (grams[context + (word,)] + strength * p(word, context[1:])) / (grams[context] + strength)
    return p, list(single)


def test_texts_travel_in_half_their_bytes(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(5000)]
    texts = ["", "é\n\0 日本"] + [" ".join(rng.choices(words, k=300)) for _ in range(50)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    sent = docs.select("text", language_model.squeezed("text").alias("sent")).toPandas()
    assert language_model.unsqueezed(sent["sent"]) == list(sent["text"]) == texts
    assert sum(map(len, sent["sent"])) < 0.6 * sum(len(t.encode()) for t in texts)


def test_scores_match_a_recursive_model(spark):
    rng = random.Random(8)
    words = ["The", "cat", "sat", "on", "a", "mat", "é", "dog"]
    texts = [" ".join(rng.choices(words, [8, 4, 3, 2, 2, 1, 1, 1], k=rng.randrange(1, 15))) for _ in range(80)]
    held_out = ["the cat flew on", "", None, "\n the CAT\tsat"]
    rows = [(i, t, i < 80) for i, t in enumerate(texts + held_out)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("learn"), strength=2.5,
                                                           block_chars=600).collect()}
    assert len(got) == len(rows)
    total = sum(len(language_model.tokens(t)) for t in texts)
    p, vocabulary = slow_model(texts, 3, 2.5)
    counts = collections.Counter(w for t in texts for w in language_model.tokens(t))
    for i, text, _ in rows:
        found = language_model.tokens(text)
        score, context = 0.0, (b"",)
        for word in found:
            score += math.log10(p(word, context[-2:]))
            context += (word,)
        base = sum(math.log10((counts[w] + .5) / (total + .5 * (len(counts) + 1))) for w in found)
        assert got[i].score == pytest.approx(score) and got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known) == (len(found), sum(w in counts for w in found))
        assert got[i].train_tokens == total
    assert sum(p(w, (b"the", b"cat")) for w in [*vocabulary, b"unseen"]) == pytest.approx(1)


def test_model_keeps_what_it_learned_when_the_corpus_grows(spark):
    """A phrase seen twice stays likelier than its words in another order, however much other text is added."""
    rows = [(1, "green ideas sleep", True), (2, "green ideas sleep", True), (3, "green ideas sleep", False),
            (4, "sleep ideas green", False)]
    for others in (0, 3000):
        more = [(10 + i, f"other words {i} follow here", True) for i in range(others)]
        docs = spark.createDataFrame(rows + more, "doc_id long, text string, learn boolean")
        got = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("learn"), block_chars=20_000)
               .where("doc_id < 10").collect()}
        assert got[1] == got[2] == pytest.approx(got[3]) and got[3] > got[4] + 1


def test_very_long_and_odd_texts_are_scored(spark):
    rows = [(1, "a b " * 300_000, "x"), (1, "a b " * 300_000, "x"), (None, None, None), (5, "\u00a0 \u3000 \t", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = language_model.score_texts(docs, F.lit(True), block_chars=100_000).collect()
    assert sorted(r.n_tokens for r in got) == [1, 3, 600_001, 600_001]
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in got)


def test_scores_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = language_model.score_texts(docs, F.lit(False)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known) for r in rows} == {(1, 3, 0), (2, 1, 0)}
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def test_sampled_pieces_decode_to_the_text(spark, model_file):
    vocabulary = piece_sampling.Vocabulary(model_file)
    texts = ["Hello  world", " leading and trailing ", "a\n\n b\t\r\n", "▁ mark ▁x", "漢字 😀 ß\x00", "", None, " ",
             "x" * 30_000, "word " * 5_000, "  \n  "]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string")
    pieces = docs.withColumn("ids", piece_sampling.encode(F.col("text"), F.col("doc_id") % len(texts), vocabulary))
    rows = {r.doc_id: r for r in pieces.withColumn("back", piece_sampling.decode(F.col("ids"), vocabulary)).collect()}
    both = piece_sampling.encode_and_compare(F.col("text"), F.col("doc_id") % len(texts), vocabulary)
    assert {r.doc_id: (r.both.pieces, r.both.lossless) for r in docs.select("doc_id", both.alias("both")).collect()} == {
        i: (r.ids, True) for i, r in rows.items()}
    assert [rows[i].back for i in range(len(texts))] == texts
    assert all(rows[i].ids == rows[i + len(texts)].ids for i in range(len(texts)))  # equal keys and texts
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert [processor.decode(rows[i].ids) for i in range(6)] == texts[:6]


def test_segmentations_are_drawn_by_weight(model_file):
    vocabulary = piece_sampling.Vocabulary(model_file, smoothing=0.3)
    import numpy as np
    n, word = 20_000, "then"
    drawn = piece_sampling.sample_pieces(piece_sampling.Lattices(vocabulary), [word] * n,
                                         np.arange(n, dtype=np.uint64) * np.uint64(2 ** 40 + 1))
    counts = collections.Counter(tuple(d.tolist()) for d in drawn)

    def paths(text):
        if not text:
            yield (), 1.0
        for end in range(1, len(text) + 1):
            if text[:end] in vocabulary.pieces:
                number, weight = vocabulary.pieces[text[:end]]
                for rest, w in paths(text[end:]):
                    yield (number, *rest), weight * w
    weights = dict(paths(" " + word))
    total = sum(weights.values())
    assert set(counts) <= set(weights)
    for path, weight in weights.items():
        assert counts[path] / n == pytest.approx(weight / total, abs=0.015)
