"""Source divergence against plain counts in whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tessera.llm import divergence
from tessera.llm.divergence import shares, skyband, source_divergence


def _expected(docs):
    counts, in_documents = {}, {}
    for text, lang, source in ([x or "" for x in row] for row in docs):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        in_documents.setdefault(lang, Counter()).update(set(terms))
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in in_documents[lang].items() if n >= 10]
        sources = {s: {t: c[t] for t in kept} for s, c in sources.items()}

        def share(c):
            return {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: share(c) for s, c in sources.items()}, share({t: sum(c[t] for c in sources.values()) for t in kept})
        for s in sources:
            pairs = [(o, sum(gap(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, gap(p[s][t], q[t])) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, rows, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(rows, key=lambda r: (-r[1], r[0].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return sorted(out)


def _documents(rng):
    vocabulary = [a + b for a in ("Ab", "é", "zz", "q", "ß", "日", "𝒳") for b in ("c", "D", "é", "", "ww", "Q")]
    docs = []
    for _ in range(400):
        lang, source = rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "c", "é", None])
        own = vocabulary[:: 1 + len(source or "") + (source == "b")]
        docs.append((rng.choice([" ", "1", "_", "\n"]).join(rng.choice(own) for _ in range(rng.randrange(0, 30))), lang, source))
    return docs + [(None, "de", "a"), ("", "de", "b"), ("only once", "de", "c"), ("x", "it", "a"), ("word " * 20_000, "en", "a")]


def test_equals_plain_counts(spark, monkeypatch):
    docs = _documents(random.Random(12))
    df = spark.createDataFrame([(*row, 1, "t") for row in docs], "text string, lang string, source string, n long, term string")
    rows = source_divergence(df.repartition(7)).collect()
    assert sorted(map(tuple, rows)) == _expected(docs)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 12)
    assert sorted(map(tuple, source_divergence(df).collect())) == _expected(docs)


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 7, 10**12 + 1, 8 * 10**15]), 8 * 10**15 + 12345
    assert shares(counts, np.int64(total), 99).tolist() == [1 + 10**9 * (int(c) + 2) // (total + 198) for c in counts]


def test_skyband_keeps_what_fewer_than_k_dominate():
    rng = np.random.default_rng(3)
    up, down = rng.integers(0, 30, 700), rng.integers(0, 30, 700)
    i = np.arange(700)
    beaten = ((up >= up[:, None]) & (down <= down[:, None]) & (i < i[:, None])).sum(axis=1)
    assert sorted(skyband(up, down, 5, step=64)) == np.flatnonzero(beaten < 5).tolist()


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
