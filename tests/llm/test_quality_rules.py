"""Quality statistics against a plain-Python count, on texts made up for the test."""

from __future__ import annotations

import random
import re

from tessera.llm.quality_rules import apply_rules


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_statistics_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a a a", "a a a a", "x y z x y z", "é b c\n\n c\r\nc\x0b"]
    texts += ["".join(rng.choice(["a", "b", "ß", " ", " ", "\n", "#", "😀"]) for _ in range(rng.randrange(300))) for _ in range(60)]
    texts.append("word " * 30000)
    df = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = apply_rules(df).select("text", "quality.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        if len(r.text or "") > 10000:
            assert r.n_repeat_words == 30000
        else:
            assert tuple(r[n] for n in names) == _expected(r.text)


def test_verdicts(spark):
    clean = "The report of the year says that a plan for schools is ready and funds are in place. "
    prose = " ".join(f"{clean}Number{i} item{i} of part{i} to site{i}." for i in range(6))
    texts = {"clean": prose, "short": clean, "loud": prose.upper(), "marked": prose.replace(" ", "$$$ "), "empty": ""}
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    failed = {r.name: r.quality.failed for r in apply_rules(df).collect()}
    assert failed["clean"] == [] or failed["clean"] == ["repetition"]
    assert "word_count" in failed["short"] and "capitals" in failed["loud"] and "symbols" in failed["marked"]
    assert "word_count" in failed["empty"]
