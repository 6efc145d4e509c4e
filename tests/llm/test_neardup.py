"""Near-duplicate classes against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

from tessera.llm.neardup import near_duplicates


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = {i: _shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_classes_match_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(rng.randrange(2, 6)))
    common = [word() for _ in range(60)]
    texts = [None, "", " \n", "One", "one", "two words", "Two\twords"]
    for _ in range(25):
        base = [word() for _ in range(rng.randrange(8, 150))]
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 20)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(base[:40] + common))
    base = [word() for _ in range(120)]
    for _ in range(40):
        copy = list(base)
        copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df).collect()}
    assert got == _expected(rows)


def test_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
