"""The corpus pipeline from end to end."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_dedup import prose


def test_all_stages_take_effect(spark, tmp_path):
    rng = random.Random(21)
    docs = {i: "\n".join(prose(rng, 9) for _ in range(6)) for i in range(40)}
    item = prose(rng, 30)
    passage = "\n".join(prose(rng, 8) for _ in range(4))
    docs |= {50: None, 51: "12 345", 52: "", 60: docs[7], 70: f"{docs[9]}\n{item}",
             80: f"{docs[10]}\n{passage}\nlast", 81: f"{prose(rng, 40)}\n{passage}"}
    docs |= {62: prose(rng, 600)}
    docs |= {63: f"{docs[62]} end"}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {*range(40), 62} <= set(found) and not {50, 51, 52, 60, 63, 70} & set(found)
    assert all(r.lossless and r.n_pieces == len(r.pieces) > 0 for r in found.values())
    assert found[81].text == docs[81].split("\n")[0] and found[81].n_chars == len(found[81].text)


def test_an_empty_corpus_passes(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
