"""Line, chunk and SimHash de-duplication against brute force, with odd rows."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from riskmart.llm import chunk_dedup, golay, line_dedup, simhash
from riskmart.llm.components import connected_components

WORDS = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def expected_lines(docs: dict[int, str | None], width: int = 3) -> dict[int, str | None]:
    first, shown = {}, {}
    for doc in sorted(docs):
        lines = (docs[doc] or "").split("\n")
        shown[doc] = [i for i, line in enumerate(lines) if line.strip()]
        for k in range(len(shown[doc]) - width + 1):
            first.setdefault(tuple(lines[i] for i in shown[doc][k:k + width]), (doc, k))
    out = {}
    for doc, text in docs.items():
        if text is None:
            out[doc] = None
            continue
        lines, gone = text.split("\n"), set()
        for k in range(len(shown[doc]) - width + 1):
            places = shown[doc][k:k + width]
            where, at = first[tuple(lines[i] for i in places)]
            if where != doc or k >= at + width:
                gone |= set(range(places[0], places[-1] + 1))
        left = [line for i, line in enumerate(lines) if i not in gone]
        out[doc] = "\n".join(left) if not gone or "".join(left).strip() else ""
    return out


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    pool = [prose(rng, 3) for _ in range(12)] + ["", ""]
    docs = {i: "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 12))) for i in range(60)}
    block = "\n".join(prose(rng, 4) for _ in range(6))
    docs |= {100: f"own\n{block}\nend", 101: f"{block}", 102: f"x\ny\n{block}\nz", 103: None, 104: "",
             105: "\n\n\n\n", 106: "\n\n\n\n", 107: "same\n" * 50}
    df = spark.createDataFrame([(k, v, "a", 1) for k, v in docs.items()], "doc_id long, text string, id string, at int")
    rows = line_dedup.drop_repeated_lines(df).collect()
    assert {r.doc_id: r.text for r in rows} == expected_lines(docs)
    assert [(r.id, r["at"]) for r in rows] == [("a", 1)] * len(docs)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[101].text == "" and by_id[101].lines_removed == 6
    assert (by_id[103].lines_before, by_id[103].lines_removed) == (0, 0)


def test_line_dedup_takes_repeated_rows_and_null_ids_alike(spark):
    text = "one line\ntwo line\nthree line"
    df = spark.createDataFrame([(1, text), (1, text), (2, text), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text or "") for r in line_dedup.drop_repeated_lines(df).collect())
    assert got == [(0, ""), (1, text), (1, text), (2, "")]
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_headings_between_blank_lines_stay(spark):
    rng = random.Random(8)
    docs = {i: f"{prose(rng, 9)}\n\nIntroduction\n\n{prose(rng, 9)}\n \t\nSummary\n\n{prose(rng, 9)}" for i in range(5)}
    passage = [prose(rng, 6) for _ in range(4)]
    docs |= {10: "\n\n".join(passage), 11: "\n".join(["", *passage, ""]), 12: "\n".join(["own", "", *passage])}
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in rows.collect()} == docs | {11: "", 12: "own\n"}


def test_documents_emptied_by_line_dedup_go(spark):
    text = "one line\n\ntwo line\nthree line\n"
    df = spark.createDataFrame([(1, text, 0), (2, text, 0), (3, "", 0)], "doc_id long, text string, n_chars long")
    rows = corpus_pipeline.drop_repeated_lines(spark, df, "").collect()
    assert sorted((r.doc_id, r.text, r.n_chars) for r in rows) == [(1, text, len(text)), (3, "", 0)]


def test_gear_hash_looks_back_sixteen_bytes():
    data = np.frombuffer(random.Random(2).randbytes(300), dtype=np.uint8)
    rolled, expected = 0, []
    for byte in data.tolist():
        rolled = ((rolled << 1) + int(chunk_dedup.GEAR[byte])) & 0xFFFF
        expected.append(rolled)
    assert chunk_dedup.gear_hash(data).tolist() == expected


def test_chunks_cover_texts_and_resist_insertions():
    rng = random.Random(3)
    text = prose(rng, 400) + " größe 漢字 " + "x" * 5000
    found = chunk_dedup.chunks(text)
    assert [a for a, *_ in found[1:]] == [b for _, b, *_ in found[:-1]] and found[-1][1] == len(text)
    assert sum(c[2] for c in found) == len(text.split())
    moved = {c[3] for c in chunk_dedup.chunks("Inserted first. " + text)}
    assert sum(c[3] in moved for c in found) >= len(found) - 8


def test_passages_that_repeat_across_documents_are_found(spark):
    rng = random.Random(4)
    docs, planted = {}, set()
    for i in range(150):
        docs[i] = prose(rng, rng.randrange(20, 200))
    for k in range(25):
        passage = prose(rng, 60)
        for i in (3 * k, 3 * k + 1):
            docs[i] = f"{prose(rng, 30)} {passage} {prose(rng, 30)}"
        planted.add(3 * k + 1)
    rows = [(k, v) for k, v in docs.items()] + [(900, None), (901, ""), (None, docs[0]), (3, docs[3])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = chunk_dedup.repeated_passages(df)
    got = found.collect()
    assert {r.doc_id for r in got} == planted
    assert all(r.first_doc_id == r.doc_id - 1 for r in got)
    assert all(docs[r.doc_id][r.start:r.end] in docs[r.first_doc_id] for r in got)
    cut = {r.doc_id: r.text for r in chunk_dedup.cut_passages(df, found).collect()}
    assert all(len(cut[i]) < len(docs[i]) for i in planted) and cut[0] == docs[0] and cut[900] is None


def test_chunks_from_different_places_are_no_passage(spark):
    rng = random.Random(9)
    text = prose(rng, 120)
    parts = [c for c in chunk_dedup.chunks(text) if c[0] >= 20 and c[2] < 9]
    docs = [(i, f"{prose(rng, 20)} {text[start - 20:end]}{prose(rng, 20)}") for i, (start, end, *_) in enumerate(parts)]
    looped = prose(rng, 5) + " "
    df = spark.createDataFrame([*docs, (900, text), (901, looped * 40)], "doc_id long, text string")
    found = chunk_dedup.repeated_passages(df).collect()
    assert {r.doc_id for r in found} <= {901}
    assert all(r.start >= 15 * len(looped) // 5 - len(looped) for r in found)  # the first place stays whole


def test_words_two_bits_apart_share_a_golay_key():
    rng = np.random.default_rng(5)
    for width in (21, 22, 23):
        words = rng.integers(0, 1 << width, 3000)
        flips = (1 << rng.integers(0, width, 3000)) | (1 << rng.integers(0, width, 3000))
        for a, b in zip(golay.codeword_keys(words, width), golay.codeword_keys(words ^ flips, width)):
            assert set(a[a >= 0]) & set(b[b >= 0])


def slow_fingerprint(text: str | None, n: int = 4) -> int:
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(6)
    docs = {}
    for i in range(30):
        words = prose(rng, 300).split()
        for j in range(5):
            words[rng.randrange(300)] = rng.choice(WORDS)
            docs[10 * i + j] = " ".join(words)
    docs |= {900: None, 901: "", 902: "Two words", 903: "two WORDS", 904: " \n\t", 905: "ÀÉ é"}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    rows = simhash.near_duplicate_groups(df).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    assert prints == {k: slow_fingerprint(v) for k, v in docs.items()}
    assert {r.doc_id: r.component_id for r in rows} == slow_groups(prints, 4)
    kept = {r.doc_id for r in simhash.drop_near_duplicates(df).collect()}
    assert kept == set(slow_groups(prints, 4).values())


def test_large_groups_stay_connected(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 1 << 63, 4)
    prints = np.unique(np.concatenate([b ^ (1 << rng.integers(0, 63, 400)) ^ (1 << rng.integers(0, 63, 400))
                                       for b in base]))
    df = spark.createDataFrame([(int(p),) for p in prints], "print long")
    links = simhash.link_fingerprints(df, 4)
    roots = connected_components(links).groupBy("root").count().collect()
    assert sorted(r["count"] for r in roots) == sorted(
        sum(int(p ^ b).bit_count() <= 2 for p in prints) for b in base)


def test_connected_components_of_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {90: 90, 95: 90, 100: 90}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
