"""Personal-data spans against Python's re; all names, numbers and addresses are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tessera.llm.pii import find_personal_data, mod97_valid


def _luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


BASE = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[ -]", "", m)) <= 19 and _luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
)


def _expected(text):
    found = [
        (m.start(), i, m.end(), kind)
        for i, (kind, pattern, valid) in enumerate(BASE)
        for m in re.finditer(pattern, text or "", re.ASCII)
        if valid(m[0])
    ]
    return sorted(found)


def test_base_kinds_match_plain_search(spark):
    rng = random.Random(11)
    parts = ["a@b.co", "x.y@", "@m.n", "_", "-", ".", " ", "é😀", "4111 1111 1111 1111", "4111111111111111", "0", "7", "12"]
    parts += ["+1 (202) 555-0100", "+", "10.0.0.255", "1.2.3.4.5", "256.1.1.1", "0001.2.3.4", "5500-0000-0000-0004", "\n", "A"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 30))) for _ in range(500)]
    texts += [None, "", "9" * 50000, "a" * 50000, "a@b.co " * 700, "." * 20000 + "1" * 20000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pii int")
    rows = find_personal_data(df).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(s.start, s.rank, s.end, s.kind) for s in r.pii if s.kind != "account"] == _expected(r.text)


def test_account_numbers_and_context(spark):
    text = "account GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32"
    pii = find_personal_data(spark.createDataFrame([(text,)], "text string")).first().pii
    assert [text[s.start : s.end] for s in pii] == ["GB82 WEST 1234 5698 7654 32"]
    assert pii[0].score > 0.8
    assert spark.range(1).select(mod97_valid(F.lit("DE89370400440532013000"))).first()[0]
