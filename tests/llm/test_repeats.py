"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tessera.llm.repeats import remove_repeats


def _expected(docs, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    windows = lambda words: [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    counts = Counter(w for words in split for w in windows(words))
    out = []
    for (doc_id, _), words in zip(docs, split, strict=True):
        gone = {j for i, w in enumerate(windows(words)) if counts[w] > 1 for j in range(i, i + window)}
        out.append((doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out, key=repr)


def _documents(rng):
    make = lambda n: [rng.choice(["a", "A", "b", "été", "日本", "x y", "c,", "d"]) for _ in range(n)]
    passages = [make(n) for n in (34, 35, 36, 60, 200)]
    docs = []
    for i in range(150):
        words = make(rng.randrange(0, 120))
        for passage in rng.sample(passages, rng.choice([0, 0, 1, 2])):
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[rng.randrange(2) :]
        docs.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    docs += [(200, None), (201, ""), (202, " \n"), (203, "a " * 400), (204, " ".join(make(20) * 9)), (205, " ".join(make(40_000)))]
    docs += [(300 + i, docs[7][1]) for i in range(9)] + [(205, " ".join(make(50))), (None, docs[8][1]), (None, None)]
    return docs + [(9, docs[9][1]), (400, " ".join(docs[11][1].split()))]


@pytest.mark.parametrize(("window", "parts"), [(35, 3), (35, 60), (7, 8), (1, 4)])
def test_equals_plain_count(spark, window, parts):
    docs = _documents(random.Random(13))
    df = spark.createDataFrame([(t, i, 1, True) for i, t in docs], "text string, doc_id long, number int, copied boolean")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    try:
        # Many small parts, so that copies of one passage are cut across them.
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        spark.conf.set(coalesce, "false")
        found = [tuple(r) for r in remove_repeats(df.repartition(4), window).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset(coalesce)
    assert sorted(found, key=repr) == _expected(docs, window)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
