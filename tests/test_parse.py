"""The Spark parser against a plain-Python parser, on real and odd tables and made-up lines."""

import pytest

from helpers import normalize, spark_rows
from reference_parse import parse_folder
from tessera.operators.parse import parse_lines, quarantine_lines
from tessera.sources.layout import SCHOOL_FIELD_NAMES
from tessera.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_reference(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lines, releases = read_table(spark, tables, "school_lines"), read_table(spark, tables, "census_releases")
    kept, bad = parse_folder(tables)
    cols = ["archive", "chunk", "line_no", *SCHOOL_FIELD_NAMES]
    assert spark_rows(parse_lines(lines, releases)) == normalize([tuple(r[c] for c in cols) for r in kept])
    qcols = ["archive", "member", "chunk", "line_no", "n_fields", "n_expected", "line_text", "reason"]
    assert spark_rows(quarantine_lines(lines, releases)) == normalize([tuple(r[c] for c in qcols) for r in bad])


def _lines_df(spark, rows, charset="latin-1"):
    # Made-up staged lines: two chunks with different layouts, odd rows included.
    data = [
        ("a.zip", "m.csv", c, n, bytearray(text.encode(charset) if isinstance(text, str) else text), None)
        for c, n, text in rows
    ]
    return spark.createDataFrame(data, "archive string, member string, chunk int, line_no bigint, line binary, staged_at timestamp")


def test_binds_by_header_name_and_sets_aside_bad_lines(spark):
    rows = [
        (0, 1, "CO_ENTIDADE;NO_ENTIDADE;NU_LATITUDE;IN_INTERNET\r"),
        (0, 2, '11;"ESCOLA ""A""; B";-7,5;1\r'),
        (0, 3, "12;SÃO JOÃO;NA;0"),
        (0, 3, "12;SÃO JOÃO;NA;0"),
        (0, 4, "13;curta"),
        (1, 1, "NO_ENTIDADE;CO_ENTIDADE;IN_INTERNET;NU_LATITUDE"),
        (1, 2, "Na;14;;1.5"),
        (1, 3, "x;15;1;2;extra"),
    ]
    releases = spark.createDataFrame(
        [(1, 2025, "u", "a.zip", "m.csv", " Latin-1 ", ";", ",", None)],
        "release_id long, census_year int, url string, archive string, member string, encoding string, "
        "separator string, decimal_mark string, published_at timestamp",
    )
    lines = _lines_df(spark, rows)
    got = {
        (r.chunk, r.line_no): (r.CO_ENTIDADE, r.NO_ENTIDADE, r.NU_LATITUDE, r.IN_INTERNET)
        for r in parse_lines(lines, releases).collect()
    }
    assert got == {
        (0, 2): (11, 'ESCOLA "A"; B', -7.5, True),
        (0, 3): (12, "SÃO JOÃO", None, False),
        (1, 2): (14, "Na", None, None),
    }
    bad = {(r.chunk, r.line_no): (r.n_fields, r.n_expected, r.reason) for r in quarantine_lines(lines, releases).collect()}
    assert bad == {(0, 4): (2, 4, "field count"), (1, 3): (5, 4, "field count")}
