"""Importance resampling against a plain count of every run of words."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tessera.llm.resampling import resample


def _runs(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def _expected(docs, target, percent):
    counted = [(doc_id, *_runs(text)) for doc_id, text in docs]
    corpus, wanted = (sum((c for *_, c in rows), Counter()) for rows in (counted, [_runs(t) for t in target]))
    all_corpus, all_wanted = sum(corpus.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (all_corpus + 10_000) / ((corpus[b] + 1) * (all_wanted + 10_000))))

    rows = []
    for doc_id, n_words, runs in counted:
        weight = sum(n * gain(b) for b, n in runs.items())
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, sum(runs.values()), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {id(r): i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return sorted(((*r[:4], rank.get(id(r))) for r in rows), key=repr)


@pytest.mark.parametrize("percent", [5, 60])
def test_equals_plain_count(spark, percent):
    rng = random.Random(11)
    vocabulary = ["the", "The", "été", "x1", "a", "zebra", "Ünit", "q-r", "don't", "日本", "\x7f", "…", "'", "é"]
    text = lambda n: rng.choice([" ", ", ", "\n\n"]).join(rng.choice(vocabulary) for _ in range(n))
    docs = [(i, text(rng.randrange(0, 90))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " ;"), (303, "one"), (304, "One two"), (305, text(30_000)), (306, docs[5][1])]
    target = [text(40) for _ in range(5)] + [None, "", "zebra zebra zebra"]
    df = spark.createDataFrame([(t, i, 1, "r") for i, t in docs], "text string, doc_id long, weight int, rank string")
    found = resample(df.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert sorted(map(tuple, found.collect()), key=repr) == _expected(docs, target, percent)


def test_rows_without_or_with_equal_ids(spark):
    words = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(None, words), (None, None), (1, words), (1, words)], "doc_id long, text string")
    rows = resample(docs, spark.createDataFrame([], "text string"), 100).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert len({r.score for r in rows if r.doc_id == 1}) == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0
