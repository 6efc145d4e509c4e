"""Schools under new codes, against a comparison of all pairs."""

from __future__ import annotations

import math
import random

from tessera.operators import codechange
from tessera.operators.codechange import MAX_KM, SIMILARITY, code_changes

SCHEMA = "NU_ANO_CENSO int, CO_ENTIDADE long, NO_ENTIDADE string, NU_LATITUDE double, NU_LONGITUDE double"


def _grams(name):
    return {f" {name} "[i : i + 3] for i in range(len(name))}


def _km(a, b):
    p, q = ([math.radians(x) for x in side] for side in (a, b))
    h = math.sin((p[0] - q[0]) / 2) ** 2 + math.cos(p[0]) * math.cos(q[0]) * math.sin((p[1] - q[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def _brute_force(lives):
    found = {}
    for new, name, at, first, _ in lives:
        options = []
        for old, other, place, _, last in lives:
            a, b = _grams(name), _grams(other)
            alike, km = len(a & b) / len(a | b), _km(at, place)
            if last < first and km <= MAX_KM and alike >= SIMILARITY:
                options.append((alike, -km, last, -old))
        if options:
            found[new] = -max(options)[3]
    return found


def test_equals_all_pairs(spark):
    """Names and places made up for the test; some lie on the date line, some share a point."""
    rng = random.Random(4)
    words = ["ESCOLA", "MUNICIPAL", "ANA", "ANITA", "MARIA", "MARIO", "SILVA", "SILVIA", "7"]
    lives = []
    for code in range(300):
        lat, lon = rng.choice([(-10.0, -50.0), (0.0, 0.0), (5.0, 179.999), (5.0, -179.999)])
        first = rng.randrange(2015, 2024)
        at = (lat, lon) if code % 5 == 0 else (lat + rng.uniform(-0.01, 0.01), lon + rng.uniform(-0.0009, 0.0009))
        lives.append((code, " ".join(rng.sample(words, rng.randrange(1, 5))), at, first, rng.randrange(first, 2025)))
    rows = [(year, code, name, *at) for code, name, at, first, last in lives for year in {first, last}]
    got = {r.CO_ENTIDADE: r.previous_code for r in code_changes(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = _brute_force(lives)
    assert len(expected) > 100
    assert got == expected


def test_odd_rows(spark):
    """Names in another spelling, names and places that are missing in some years, and repeated rows."""
    rows = [
        (2015, 1, "Escola  \"São José\"", 1.0, 1.0),
        (2016, 1, None, 1.0, 1.0),
        (2017, 2, None, None, 1.0),
        (2018, 2, "ESCOLA SAO JOSE", 1.001, 1.0),
        (2018, 3, "ESCOLA SAO JOSE", 2.0, 1.0),
        (2018, 4, None, 1.0, 1.0),
        (2018, 5, "--", 1.0, 1.0),
        (2018, None, "ESCOLA SAO JOSE", 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows * 2, SCHEMA)
    (found,) = code_changes(df).collect()
    assert (found.CO_ENTIDADE, found.first_year, found.previous_code, found.previous_last_year, found.similarity) == (2, 2017, 1, 2016, 1.0)
    assert 0.1 < found.distance_km < 0.12
    assert code_changes(df.limit(0)).count() == 0


def test_schools_that_never_change_are_not_compared(spark, monkeypatch):
    """One of 100 made-up neighbours goes on under a new code."""
    postings, compared = codechange._postings, []

    def counted(ends, *args):
        compared.append(ends.count())
        return postings(ends, *args)

    monkeypatch.setattr(codechange, "_postings", counted)
    lives = [(code, 2015, 2024) for code in range(99)] + [(200, 2015, 2019), (201, 2020, 2024)]
    rows = [(year, code, f"ESCOLA {code % 100}", 1.0, 1.0) for code, *ends in lives for year in ends]
    (found,) = code_changes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (found.CO_ENTIDADE, found.previous_code) == (201, 200)
    assert compared == [1, 1]
