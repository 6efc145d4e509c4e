"""Tables updated in parts, the merged history and the school dimension stored that way."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from tessera.operators.current import merged_history
from tessera.operators.dimension import TRACKED, school_versions
from tessera.plans import census
from tessera.plans.workspace import shared_root
from tessera.sinks.parts import stored_parts, update_parts
from tessera.sources.tables import read_table


def _files(folder):
    return {p for p in Path(str(folder).removeprefix("file:")).rglob("*") if p.is_file()}


def test_only_changed_parts_are_written(spark, scratch_dir):
    year = F.col("year")
    make = lambda rows: spark.createDataFrame(rows, "year int, a int, b int, name string")
    rows = [(2020, 1, None, "x"), (2020, 2, 3, None), (2021, None, 1, "é"), (2022, 5, 5, "")]
    assert spark_rows(update_parts(make(rows), "parts_probe", year, scratch_dir)) == spark_rows(make(rows))
    files = _files(scratch_dir)
    update_parts(make(rows[::-1]), "parts_probe", year, scratch_dir)
    assert _files(scratch_dir) == files
    # A value that moves to the next column is a change, a year may go, and another may come.
    rows = [(2020, None, 1, "x"), rows[1], rows[2], (2023, 0, 0, "new")]
    assert spark_rows(update_parts(make(rows), "parts_probe", year, scratch_dir)) == spark_rows(make(rows))
    assert {p.parent.name for p in _files(scratch_dir) - files if p.suffix == ".parquet"} == {"_part=2020", "_part=2023"}
    before = stored_parts(spark, "parts_probe")
    broken = make(rows).withColumn("a", F.when(F.col("year") == 2023, F.raise_error(F.lit("stopped")).cast("int")).otherwise(7))
    with pytest.raises(Exception, match="stopped"):
        update_parts(broken, "parts_probe", year, scratch_dir)
    assert stored_parts(spark, "parts_probe") == before
    assert spark_rows(spark.table("parts_probe")) == spark_rows(make(rows))
    assert update_parts(make([]), "parts_probe", year, scratch_dir).count() == 0


def test_a_second_merge_writes_nothing(spark, data_root):
    tables = f"{data_root}/sf0.001"
    first = spark_rows(census.merge_into_history(spark, tables))
    folder = f"{shared_root(spark)}/tessera/tables/{census.HISTORY_TABLE}"
    files = _files(folder)
    assert files
    assert spark_rows(census.merge_into_history(spark, tables)) == first
    assert _files(folder) == files


def _expected_versions(rows):
    schools, out = {}, []
    for row in rows:
        schools.setdefault(row["CO_ENTIDADE"], []).append(row)
    for school, history in schools.items():
        versions, previous = [], None
        for row in sorted(history, key=lambda r: r["NU_ANO_CENSO"]):
            name = row["NO_ENTIDADE"]
            tracked = (None if name is None else " ".join(name.split()).upper(), *(row[c] for c in TRACKED[1:]))
            if not versions or tracked != previous:
                versions.append([row["NU_ANO_CENSO"], row])
            versions[-1][1], previous = row, tracked
        ends = [start - 1 for start, _ in versions[1:]] + [None]
        out += [(school, i + 1, *(row[c] for c in TRACKED), start, end) for i, ((start, row), end) in enumerate(zip(versions, ends, strict=True))]
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_school_versions(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    merged = merged_history(*(read_table(spark, tables, t) for t in ("schools", "school_lines", "census_releases")), years=(0, 9999))
    expected = _expected_versions([r.asDict() for r in merged.collect()])
    assert spark_rows(census.school_history_dimension(spark, tables)) == expected


def test_versions_of_made_up_histories(spark):
    rng, rows = random.Random(4), []
    for school in range(120):
        for year in rng.sample(range(2015, 2026), rng.randrange(1, 11)):
            names = ["Escola A", " escola  a", "Escola B", None]
            rows.append((year, school, rng.choice(names), rng.choice([None, 1]), "SP", 1, rng.choice([1, 1, 2]), 1))
    df = spark.createDataFrame(rows, f"NU_ANO_CENSO int, CO_ENTIDADE long, {TRACKED[0]} string, CO_MUNICIPIO long, SG_UF string, " + ", ".join(f"{c} int" for c in TRACKED[3:]))
    assert spark_rows(school_versions(df)) == _expected_versions([r.asDict() for r in df.collect()])


def test_a_new_year_leaves_closed_versions_in_place(spark, scratch_dir):
    kinds = f"NU_ANO_CENSO int, CO_ENTIDADE long, {TRACKED[0]} string, CO_MUNICIPIO long, SG_UF string, " + ", ".join(f"{c} int" for c in TRACKED[3:])
    row = lambda year, school, place: (year, school, "E", place, "SP", 1, 1, 1)
    rows = [row(2019, 1, 5), row(2020, 1, 6), row(2019, 2, 7), row(2020, 2, 7)]
    part = F.coalesce("valid_to", F.lit(9999))
    update_parts(school_versions(spark.createDataFrame(rows, kinds)), "dimension_probe", part, scratch_dir)
    files = _files(scratch_dir)
    rows += [row(2021, 1, 8), row(2021, 2, 7)]
    stored = update_parts(school_versions(spark.createDataFrame(rows, kinds)), "dimension_probe", part, scratch_dir)
    assert {(r.CO_ENTIDADE, r.version, r.valid_from, r.valid_to) for r in stored.collect()} == {
        (1, 1, 2019, 2019), (1, 2, 2020, 2020), (1, 3, 2021, None), (2, 1, 2019, None)
    }
    assert {p.parent.name for p in _files(scratch_dir) - files if p.suffix == ".parquet"} == {"_part=2020", "_part=9999"}
