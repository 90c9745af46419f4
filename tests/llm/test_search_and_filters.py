"""Leak search, vector search, URL filter and personal data against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

from riskmart.llm import decontamination, personal_data, url_filter, vector_search
from riskmart.llm.jobs import personal_data_spans
from tests.llm.test_dedup import prose


def slow_distance(item: str, window: str) -> int:
    row = [0] * (len(window) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(window, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def edited(rng: random.Random, text: str, n: int) -> str:
    for _ in range(n):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1:]
    return text


def test_edit_distance_matches_a_table():
    rng = random.Random(9)
    for _ in range(200):
        item = "".join(rng.choices("abc", k=rng.randrange(1, 90)))
        window = "".join(rng.choices("abc", k=rng.randrange(0, 120)))
        assert decontamination.least_distance(decontamination.symbol_masks(item), len(item), window) == \
            slow_distance(item, window)


def test_leaks_are_found_within_the_error_budget(spark):
    rng = random.Random(10)
    items = {i: prose(rng, rng.randrange(12, 60)) for i in range(20)}
    docs = {i: prose(rng, 80) for i in range(100)}
    for i in range(20):
        budget = int(len(items[i]) * 0.07)
        docs[i] = f"{prose(rng, 20)} {edited(rng, items[i], rng.randrange(budget + 1)).upper()}\n{prose(rng, 9)}"
    bench = spark.createDataFrame([*items.items(), (50, None), (51, ""), (52, "short"), (0, items[0])],
                                  "item_id long, text string")
    df = spark.createDataFrame([*docs.items(), (200, None), (201, "")], "doc_id long, text string")
    expected = {}
    for doc, text in docs.items():
        for number, item in items.items():
            edits = slow_distance(item, decontamination.normalise(text)) if doc == number or doc > 95 else 999
            if edits <= int(len(item) * 0.07):
                expected[doc, number] = edits
    for size in (4_000_000, 500):  # one block, several blocks
        rows = decontamination.find_leaks(df, bench, block_chars=size).collect()
        assert {(r.doc_id, r.item_id): r.edits for r in rows} == expected and len(rows) == len(expected)
    kept = decontamination.drop_contaminated(df, bench)
    assert {r.doc_id for r in kept.collect()} == {*range(20, 100), 200, 201}
    assert decontamination.find_leaks(df, bench.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    items = {1: "What is 12 + 7?", 2: "12 + 7", 3: "日本の首都はどこですか", 4: "Größe", 5: "?!", 6: " "}
    docs = {1: "Asked: what is\n12 + 7?", 2: "12 + 75", 3: "112 + 7", 4: "問題：日本の首都はどこですか。", 5: "今日本の首都はどこですかと",
            6: "größe", 7: "größenwahn, Übergröße", 8: "What is 12 + 8?!", 9: "größenwahn größe"}
    found = decontamination.find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                       spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found.collect()) == [
        (1, 1, 0), (1, 2, 0), (4, 3, 0), (5, 3, 0), (6, 4, 0), (9, 4, 0)]


def slow_top(vectors: dict[int, list[float]], k: int, every: int):
    whole = {i: [int(np.floor(x * 256)) for x in v] for i, v in vectors.items()}
    for q in whole:
        if q % every == 0:
            ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(ranked[:k], 1))


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 12))
    vectors = {i: (centres[i % 6] * rng.choice([0.1, 1, 1, 5]) + rng.normal(size=12) * 0.05).tolist()
               for i in range(3000)}
    vectors |= {i: vectors[i - 1] for i in range(100, 130)}                   # ties
    vectors |= {4000: [0.0] * 12, 4010: [1.0], 4020: [], 4050: [-1e-3] * 12}  # odd lengths
    rows = [(i, v, "x") for i, v in vectors.items()]
    rows += [(5000, None, "x"), (5010, [1.0, None], "x"), (5020, [float("nan")] * 12, "x"),
             (5030, [float("inf")] * 12, "x"), (None, [1.0] * 12, "x"), rows[0]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")
    expected = set(slow_top(vectors, 5, 50))
    for block in (2_000_000, 120):
        got = vector_search.top_inner_products(df, F.col("id") % 50 == 0, block_values=block).collect()
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert vector_search.top_inner_products(df.limit(0), F.col("id") % 50 == 0).count() == 0
    few = df.where("vec_id in (50, 51, 52)")
    assert vector_search.top_inner_products(few, F.col("id") % 50 == 0).count() == 2


def test_cascade_lists_exactly_the_listed_hosts(spark):
    rng = random.Random(12)
    hosts = sorted({f"{prose(rng, 1)}{i}.example.net" for i in range(3000)})
    listed = set(rng.sample(hosts, 400))
    pages = spark.createDataFrame([(i, f"http://{h}/a?b#c", h) for i, h in enumerate(hosts + hosts[:50])],
                                  "page_id long, url string, host string")
    blocked = spark.createDataFrame([(h,) for h in [*listed, "elsewhere.example.net", None, hosts[0]]], "host string")
    for most in (4_000_000, 150):
        rows = url_filter.judge_urls(pages, blocked, rules=(), max_keys=most).collect()
        assert len(rows) == len(hosts) + 50
        assert {r.host for r in rows if r.verdict == "block"} == listed | {hosts[0]}
    nothing = url_filter.judge_urls(pages, blocked.limit(0), rules=())
    assert nothing.where("verdict = 'block'").count() == 0


def test_longest_rule_wins(spark):
    cases = {
        "https://A.Example.ORG/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12?x": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "http://notcom/fr/": ("notcom", "/fr/", None, "allow"),
        "http://x.com/fr/a://b": ("x.com", "/fr/a://b", "com/fr/", "allow"),
        "http://spam-farm.example.com/de/": ("spam-farm.example.com", "/de/", "com/de/", "block"),
        "http://spam-farm.example.com/en/": ("spam-farm.example.com", "/en/", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    listed = url_filter.hosts_named(pages.select(url_filter.host_of(F.col("url")).alias("host")))
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == cases


KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def slow_spans(text: str | None) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in KINDS.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or \
                    kind == "card" and 16 <= len(digits) <= 19 and luhn % 10 == 0 or \
                    kind == "phone" and 8 <= len(digits) <= 15:
                out.append((kind, m.start(), m.end()))
    return out


def test_pattern_spans_match_plain_search(spark, sf001):
    rng = random.Random(13)
    # made up for this test: no address, card or number here belongs to anyone
    parts = ["a@b.c", "a.b@c-d.e.f", "@", ".", "1.2.3.4", "0001.2.3.255", "256.1.1.1", "4539 1488 0343 6467", " ", "+",
             "4539-1488-0343-6467", "4539148803436468", "+1 (555) 010-9999", "+49.30", "é", "😀", "x_", "-", "7", "\n"]
    docs = {i: "".join(rng.choices(parts, k=rng.randrange(1, 25))) for i in range(1500)}
    long = {2002: "9" * 60_000, 2003: "a" * 200_000 + "@", 2004: "1 " * 30_000}  # no personal data
    docs |= {2000: None, 2001: ""} | long
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    rows = df.select("doc_id", personal_data.pattern_spans("text").alias("s")).collect()
    assert {r.doc_id: [(s.kind, s.start, s["end"]) for s in r.s or []] for r in rows} == \
        {k: slow_spans(v) if k not in long else [] for k, v in docs.items()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in personal_data_spans(spark, sf001).collect():
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in slow_spans(texts[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and r.spans.startswith(listed)


def test_words_that_disclose_an_entity_are_found(spark):
    rng = random.Random(14)
    # an address made up for this test
    docs = {i: f"{prose(rng, 6)} Zanzibar {prose(rng, 3)} zz@example.org {prose(rng, 5)}\n{prose(rng, 9)}" for i in range(5)}
    docs |= {i: "\n".join(prose(rng, 12) for _ in range(8)) for i in range(10, 300)} | {400: None}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = personal_data.find_personal_data(df)
    rows = {r.doc_id: r for r in found.join(df, "doc_id").withColumn(
        "clean", personal_data.redact("text", "spans")).collect()}
    for i in range(5):
        assert {docs[i][s.start:s["end"]] for s in rows[i].spans} == {"zz@example.org", "Zanzibar"}
        assert "[term]" in rows[i].clean and "[email]" in rows[i].clean and "@" not in rows[i].clean
    assert all(not rows[i].spans and rows[i].clean == docs[i] for i in docs if i >= 10)


def slow_terms(docs: dict[int, str | None], disclosure: float = 0.9, chance: float = 0.05) -> set[tuple[int, int, int]]:
    near, places, seen, n = {}, {}, Counter(), 0
    for doc, text in docs.items():
        if text is None:
            continue
        lines, start = text.split("\n"), 0
        starts = [0, *accumulate(len(line) + 1 for line in lines)]
        n += len(lines)
        for line in lines:
            seen.update({w.lower() for w in re.findall(r"[^\W\d_]{3,}", line)})
        for _, start, end in slow_spans(text):
            at = text.count("\n", 0, start)
            for i in range(max(at - 1, 0), min(at + 2, len(lines))):
                near.setdefault(text[start:end], set()).add((doc, i))
                for m in re.finditer(r"[^\W\d_]{3,}", lines[i]):
                    if m[0] not in text[start:end]:
                        places.setdefault((text[start:end], m[0].lower()), set()).add(
                            (doc, at, i, starts[i] + m.start(), starts[i] + m.end()))
    out = set()
    for (entity, term), found in places.items():
        both, times = len({(d, i) for d, _, i, _, _ in found}), len({(d, at) for d, at, _, _, _ in found})
        again, expected = min(both, times) - 1, (len(near[entity]) - 1) * (seen[term] - 1) / n
        if again > expected > 0 and again * math.log(again / expected) - again + expected >= -math.log(chance) and \
                math.log(both * n / (len(near[entity]) * seen[term])) >= disclosure * math.log(n / len(near[entity])):
            out |= {(d, a, b) for d, _, _, a, b in found}
    return out


def test_disclosing_words_match_brute_force(spark):
    rng = random.Random(15)
    docs = {i: "\n".join(prose(rng, 9) for _ in range(6)) for i in range(400)}
    # names, addresses and numbers made up for this test
    copied = f"{prose(rng, 4)} Quillfeather q.f@example.net {prose(rng, 3)}"
    docs |= {i: f"{prose(rng, 9)}\n\n{copied}\n\n{prose(rng, 9)}" for i in range(500, 540)}   # one line, copied
    docs |= {i: f"{prose(rng, 9)}\n\n{prose(rng, 3)} Brambleworth {prose(rng, i % 5)} bw@example.org\n\n{prose(rng, 9)}"
             for i in (600, 601)}                                                               # two different lines
    docs |= {i: f"{prose(rng, 12)}\n\nOttoline Vex\n+1 (555) 010-4477\n\n{prose(rng, 5)}" for i in (700, 701, 702)}
    docs |= {800: f"{prose(rng, 5)} Onceonly {prose(rng, 2)} once@example.com", 801: None, 802: ""}
    found = personal_data.disclosing_terms(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    rows = {(r.id, r.start, r["end"]) for r in found.collect()}
    assert rows == slow_terms(docs)
    words = {docs[d][a:b] for d, a, b in rows}
    assert {"Quillfeather", "Brambleworth", "Ottoline", "Vex"} <= words and "Onceonly" not in words
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
