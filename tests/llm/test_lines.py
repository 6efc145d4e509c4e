"""Line deduplication against all lines compared with each other in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from tessera.llm.lines import deduplicate_lines
from tessera.llm.linesketch import band_keys, least_hashes, parity_sketches


def _grams(line):
    units = line.encode("utf-16-be")
    return {units[i : i + 8] for i in range(0, max(1, len(units) - 7), 2)}


def _expected(rows):
    lines = {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        for n, line in enumerate((text or "").split("\n")):
            if line.strip(" \t\n\x0b\x0c\r"):
                lines.setdefault(line, []).append((doc, n))
    label = {x: x for x in lines}
    every = list(lines)
    sets = {x: _grams(x) for x in every}
    for i, a in enumerate(every):
        for b in every[i + 1 :]:
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = label[b], label[a]
                label = {k: new if v == old else v for k, v in label.items()}
    kept = {}
    for line, places in lines.items():
        kept[label[line]] = min(kept.get(label[line], places[0]), *places)
    stay = set(kept.values())
    out = {}
    for doc, text in rows:
        own = None if text is None else text.split("\n")
        out[doc] = own and "\n".join(x for n, x in enumerate(own) if (doc, n) in stay or not x.strip(" \t\n\x0b\x0c\r"))
    return out


def test_matches_all_pairs(spark):
    rng = random.Random(9)
    make = lambda n: "".join(rng.choice("abcdefghij éß😀") for _ in range(n))
    pool = [make(rng.randrange(1, 160)) for _ in range(40)]
    for line in list(pool):
        for _ in range(2):
            at = rng.randrange(len(line))
            pool.append(line[:at] + rng.choice(["", "Q", "zz"]) + line[at + 1 :])
    rows = [(i, "\n".join(rng.choice([*pool, "", " "]) for _ in range(rng.randrange(0, 9)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, make(30000)), (104, "short\nshort")]
    df = spark.createDataFrame([(t, i, "x", 0) for i, t in rows], "text string, doc_id long, line_id string, n_chars int")
    out = deduplicate_lines(df).collect()
    assert {r.doc_id: r.text for r in out} == _expected(rows)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in out)


def test_short_lines_that_differ_in_one_character(spark):
    rng = random.Random(5)
    rows = []
    for n in range(42, 78, 2):
        line = "".join(rng.choice("abcdefghijklmnopqrst ") for _ in range(n))
        rows += [(2 * n, line), (2 * n + 1, line[: n // 2] + "Z" + line[n // 2 + 1 :])]
    out = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in out} == {i: i % 2 for i, _ in rows}


def test_lines_that_repeat_a_phrase(spark):
    """Lines of one phrase have the same shingles, however often it stands there."""
    rng = random.Random(4)
    phrases = ["".join(rng.choice("abcdefghijklmnop ") for _ in range(n)) for n in (40, 60) * 8]
    rows = [(i, phrase * times) for i, phrase in enumerate(phrases) for times in (100, 200)]
    df = spark.createDataFrame([(2 * i + (len(t) > 100 * len(phrases[i])), t) for i, t in rows], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in deduplicate_lines(df).collect()} == {i: i % 2 for i in range(32)}


def test_empty_table(spark):
    assert deduplicate_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_recall_on_real_lines(spark, data_root):
    """Of all similar pairs among real lines, at least 99 in 100 end up in one class."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    lines = sorted({x for r in docs.collect() for x in (r.text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")})
    sets, holders, pairs = [_grams(x) for x in lines], {}, set()
    for i, grams in enumerate(sets):
        common = Counter(j for g in grams for j in holders.get(g, ()))
        pairs |= {(i, j) for j, n in common.items() if 100 * n >= 80 * (len(grams) + len(sets[j]) - n)}
        for g in grams:
            holders.setdefault(g, []).append(i)
    # Each line as a document of its own: lines of one class leave one behind.
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    gone = {r.doc_id for r in deduplicate_lines(df).where("n_removed > 0").collect()}
    assert len(pairs) > 30
    assert sum(max(pair) in gone for pair in pairs) >= 0.99 * len(pairs)
    assert gone <= {max(pair) for pair in pairs} | {min(pair) for pair in pairs}


def test_sketches_of_many_lines_at_once():
    """A line's sketch does not depend on the lines beside it, and counts its shingles exactly."""
    rng = random.Random(6)
    lines = ["".join(rng.choice("abcdefgh é😀") for _ in range(n)) for n in (1, 2, 3, 4, 5, 7, 8, 9, 11, 40, 300, 5000)]
    lines += ["ab" * 3000, "0123456789" * 90]
    units = [x.encode("utf-16-le") for x in lines]
    together = pa.array(units, pa.binary())
    assert parity_sketches(together).field("n").to_pylist() == [len(_grams(x)) for x in lines]
    alone = [pa.array([u], pa.binary()) for u in units]
    assert band_keys(together).to_pylist() == [band_keys(x).to_pylist()[0] for x in alone]
    longer = [{u[i : i + 16] for i in range(0, max(1, len(u) - 15), 2)} for u in units]
    assert [len(least_hashes(x)) for x in alone] == [min(36, len(s)) for s in longer]
    assert band_keys(pa.array([], pa.binary())).to_pylist() == []
