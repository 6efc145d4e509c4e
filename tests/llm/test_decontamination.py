"""Benchmark matches against a plain search of every window in every document."""

from __future__ import annotations

import random
import re

from tessera.llm import jobs
from tessera.llm.decontamination import TermIndex, contamination


def _terms(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def _expected(docs, items):
    out = []
    for doc_id, text in docs:
        words, hit, found = _terms(text), set(), set()
        for item_id, item in items:
            t = _terms(item)
            for w in [t[i : i + 13] for i in range(max(1, len(t) - 12))] if t else []:
                for p in range(len(words) - len(w) + 1):
                    if words[p : p + len(w)] == w:
                        hit.update(range(p, p + len(w)))
                        found.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return out


def test_hits_match_plain_search(spark):
    rng = random.Random(6)
    vocabulary = ["the", "of", "É", "a1", "x", "yy", "zé", "Word", "rare", "q", "is", "was"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([3, 12, 13, 14, 30]))) for i in range(12)]
    items += [(100, "the the the the the the the the the the the the the the the"), (101, "?!"), (102, None), (3, items[3][1])]
    docs = []
    for i in range(120):
        words = text(rng.randrange(0, 200)).split(" ")
        if rng.random() < 0.6:
            part = _terms(rng.choice(items)[1])
            a = rng.randrange(0, 1 + len(part) // 3)
            words[len(words) // 2 : len(words) // 2] = part[a:]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(words).upper() if i % 5 == 0 else "-".join(words)))
    docs += [(500, None), (501, ""), (502, "the " * 400)]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int")
    rows = contamination(df, spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(d, n, h, f, c) for d, n, h, f, c in _expected(docs, items)]


def test_proximity_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "nothing then gamma alpha of beta"), (2, "alpha " + "x " * 200 + "beta gamma")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Alpha beta gamma")], "item_id long, text string")
    assert [tuple(r) for r in TermIndex(docs, items).near().collect()] == [(1, 7)]
    assert [r.n_hit for r in contamination(docs, items.limit(0)).collect()] == [0, 0]
    assert contamination(docs.limit(0), items).count() == 0


def test_reworded_passages_are_reported(spark, scratch_dir):
    """An item's words in another order, with the first and the last ``gap`` words apart."""
    gaps = {(start, gap): start * 100 + gap for start in (0, 20, 24, 49) for gap in (2, 26, 40, 49, 50, 75)}
    text = lambda start, gap: "x " * start + "gamma alpha " + "x " * (gap - 2) + "beta" + " x" * 60
    docs = [(i, text(*at)) for at, i in gaps.items()] + [(9999, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(7, "Alpha beta gamma")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = {r.doc_id: r for r in jobs.benchmark_contamination(spark, scratch_dir).collect()}
    assert {i: r.near_items for i, r in rows.items()} == {9999: []} | {i: ["7"] if gap < 50 else [] for (_, gap), i in gaps.items()}
    assert not any(r.n_hit or r.contaminated for r in rows.values())
