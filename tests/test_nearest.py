"""The nearest-neighbour search against all distances."""

from __future__ import annotations

import math
import random

import pytest

from tessera.operators import nearest
from tessera.operators.current import current_census
from tessera.operators.nearest import nearest_secondary_schools
from tessera.plans.census import nearest_secondary_school
from tessera.sources.tables import read_table

KINDS = "NU_ANO_CENSO int, CO_ENTIDADE long, NU_LATITUDE double, NU_LONGITUDE double, QT_MAT_FUND int, QT_MAT_MED int, TP_SITUACAO_FUNCIONAMENTO int"


def _km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def _check(found, rows):
    active = [r for r in rows if r["TP_SITUACAO_FUNCIONAMENTO"] == 1 and None not in (r["NU_LATITUDE"], r["NU_LONGITUDE"])]
    at = {(r["NU_ANO_CENSO"], r["CO_ENTIDADE"]): (r["NU_LATITUDE"], r["NU_LONGITUDE"]) for r in active}
    targets = {}
    for r in active:
        if (r["QT_MAT_MED"] or 0) > 0:
            targets.setdefault(r["NU_ANO_CENSO"], []).append(r["CO_ENTIDADE"])
    origins = {(r["NU_ANO_CENSO"], r["CO_ENTIDADE"]) for r in active if (r["QT_MAT_FUND"] or 0) > 0 and r["QT_MAT_MED"] == 0}
    assert sorted((r.NU_ANO_CENSO, r.CO_ENTIDADE) for r in found) == sorted(origins)
    for r in found:
        own = at[r.NU_ANO_CENSO, r.CO_ENTIDADE]
        distances = [(_km(own, at[r.NU_ANO_CENSO, t]), t) for t in targets.get(r.NU_ANO_CENSO, [])]
        if not distances:
            assert (r.nearest_school, r.distance_km) == (None, None)
            continue
        least = min(distances)[0]
        assert r.distance_km == pytest.approx(least, abs=1e-6)
        near = [t for km, t in distances if km <= least + 1e-9]
        assert r.nearest_school in near
        if at[r.NU_ANO_CENSO, r.nearest_school] == own:
            assert r.nearest_school == min(near)


def test_equals_all_distances_near_and_far(spark):
    rng, rows = random.Random(2), []
    for year, n_targets in ((2020, 60), (2021, 1), (2022, 0), (2023, 300)):
        for school in range(400):
            secondary = rng.randrange(1, 9) if school < n_targets else rng.choice([0, 0, 0, None])
            place = rng.choice([
                (rng.uniform(-33, 5), rng.uniform(-73, -35)), (rng.uniform(-23.6, -23.5), rng.uniform(-46.7, -46.6)),
                (89.9, rng.uniform(-180, 180)), (rng.uniform(-1, 1), rng.choice([179.99, -179.99])), (-10.0, -40.0), (None, -40.0),
            ])
            rows.append((year, school, *place, rng.choice([0, 10, 20, None]), secondary, rng.choice([1, 1, 1, 2])))
    df = spark.createDataFrame(rows, KINDS)
    _check(nearest_secondary_schools(df).collect(), [r.asDict() for r in df.collect()])
    assert nearest_secondary_schools(df.limit(0)).count() == 0


def test_equal_coordinates_give_the_smaller_code(spark):
    rows = [(2020, 1, 0.0, 0.0, 5, 0, 1), (2020, 9, 0.0, 0.0, 0, 5, 1), (2020, 4, -0.0, 0.0, 0, 5, 1), (2020, 2, 1.0, 0.0, 0, 5, 1)]
    assert [tuple(r) for r in nearest_secondary_schools(spark.createDataFrame(rows, KINDS)).collect()] == [(2020, 1, 4, 0.0)]


def test_current_census(spark, sf001):
    current = current_census(read_table(spark, sf001, "school_lines"), read_table(spark, sf001, "census_releases"))
    _check(nearest_secondary_school(spark, sf001).collect(), [r.asDict() for r in current.collect()])


def test_a_dense_city_makes_few_pairs(spark, monkeypatch):
    """4,000 made-up schools within some ten kilometres are not all compared with each other."""
    rng, pairs, compared = random.Random(5), nearest._pairs, []

    def counted(*args):
        found = pairs(*args)
        compared.append(found.count())
        return found

    monkeypatch.setattr(nearest, "_pairs", counted)
    rows = [(2020, school, rng.uniform(-10.05, -9.95), rng.uniform(-50.05, -49.95), 5, school % 2, 1) for school in range(4000)]
    found = nearest_secondary_schools(spark.createDataFrame(rows, KINDS))
    assert found.where("nearest_school is not null").count() == 2000
    assert sum(compared) < 100 * 2000
