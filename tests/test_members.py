"""Full-width files, cut lines and line breaks in fields, against Python's own csv reader."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from helpers import normalize, spark_rows
from reference_parse import CHARSETS, INTEGER, _split, _typed, parse_folder
from tessera.operators.current import current_census
from tessera.plans.census import QUARANTINE_TABLE
from tessera.plans.members import RECORD_QUARANTINE_TABLE, parse_member_columns, parse_record_files, recover_cut_lines
from tessera.sources.layout import SCHOOL_COLUMNS
from tessera.sources.multiline import read_records
from tessera.sources.tables import read_table


def _by_prefix(name, value):
    if name in dict(SCHOOL_COLUMNS):
        return _typed(value, dict(SCHOOL_COLUMNS)[name])
    value = _typed(value, "string")
    if name.startswith(("CO_", "NU_", "QT_", "TP_")):
        return int(value) if value is not None and INTEGER.match(value) and value == value.strip() else None
    return {"1": True, "0": False}.get(value) if name.startswith("IN_") else value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_header_column_appears(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    charset = {r["archive"]: CHARSETS[r["encoding"].strip().lower()] for r in pq.read_table(f"{tables}/census_releases.parquet").to_pylist()}
    lines = {}
    for r in pq.read_table(f"{tables}/member_lines.parquet").to_pylist():
        text = r["line"].decode(charset[r["archive"]]).removesuffix("\r")
        lines[r["archive"], r["member"], r["chunk"], r["line_no"]] = _split(text)
    names = sorted({name for key, fields in lines.items() if key[3] == 1 for name in fields})
    expected = []
    for (archive, member, chunk, line_no), fields in lines.items():
        header = lines.get((archive, member, chunk, 1))
        if line_no > 1 and header and len(fields) == len(header):
            row = dict(zip(header, fields, strict=True))
            expected.append((archive, chunk, line_no, *(_by_prefix(n, row.get(n)) for n in names)))
    found = parse_member_columns(spark, tables)
    assert set(found.columns) == {"archive", "chunk", "line_no", *dict(SCHOOL_COLUMNS), *names}
    assert len(names) > len(SCHOOL_COLUMNS)
    assert spark_rows(found.select("archive", "chunk", "line_no", *names)) == normalize(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_schools_are_only_those_missing(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lines, releases = read_table(spark, tables, "school_lines"), read_table(spark, tables, "census_releases")
    latest = {}
    for r in pq.read_table(f"{tables}/census_releases.parquet").to_pylist():
        latest[r["census_year"]] = max(latest.get(r["census_year"], ()), (r["published_at"], r["release_id"], r["archive"]))
    release = {archive: number for _, number, archive in latest.values()}
    current = {tuple(r) for r in current_census(lines, releases).select("NU_ANO_CENSO", "CO_ENTIDADE").collect()}
    headers = {}
    for r in pq.read_table(f"{tables}/school_lines.parquet").to_pylist():
        if r["line_no"] == 1:
            headers[r["archive"], r["member"], r["chunk"]] = r["line"].decode("latin-1").removesuffix("\r").split(";")
    expected, used = {}, {}
    for bad in sorted(parse_folder(tables)[1], key=lambda b: (b["chunk"], b["line_no"])):
        text = bad["line_text"]
        if bad["archive"] not in release or text is None or bad["n_expected"] is None or bad["n_fields"] >= bad["n_expected"] or text.count('"') % 2:
            continue
        row = dict(zip(headers[bad["archive"], bad["member"], bad["chunk"]], _split(text)))
        row = {name: _typed(row.get(name), kind) for name, kind in SCHOOL_COLUMNS}
        key = row["NU_ANO_CENSO"], row["CO_ENTIDADE"]
        if None not in key and key not in current:
            expected[key] = (*row.values(), release[bad["archive"]])
            used[key] = bad["archive"], bad["member"], bad["chunk"], bad["line_no"]
    found = recover_cut_lines(spark, tables)
    assert spark_rows(found) == normalize(expected.values())
    assert folder == "odd" or expected
    left = {tuple(r) for r in spark.table(QUARANTINE_TABLE).select("archive", "member", "chunk", "line_no").collect()}
    assert left == {(b["archive"], b["member"], b["chunk"], b["line_no"]) for b in parse_folder(tables)[1]} - set(used.values())


def _made_up_file(rng, n):
    """A made-up file: quoted fields with line breaks, quotes and separators, in Latin-1."""
    piece = lambda: rng.choice(["\n", "\n\n", '"', ";", "é", "a b", "ÿ", "", "x" * 30])
    rows = [["NU_ANO_CENSO", "NO_ENTIDADE", "CO_ENTIDADE"]]
    rows += [["2025", "".join(piece() for _ in range(rng.randrange(6))), str(i)] for i in range(n)]
    out = io.StringIO()
    csv.writer(out, delimiter=";", lineterminator="\n").writerows(rows)
    return out.getvalue()


@pytest.mark.parametrize("split_bytes", [700, 100_000_000])
def test_line_breaks_in_fields_equal_csv_wherever_files_are_split(spark, tmp_path, split_bytes):
    rng, expected = random.Random(8), []
    for chunk, n in enumerate((1, 400, 60)):
        text = _made_up_file(rng, n)
        (tmp_path / f"files/archive=a.zip/chunk={chunk}").mkdir(parents=True)
        (tmp_path / f"files/archive=a.zip/chunk={chunk}/part.csv").write_bytes(text.encode("latin-1"))
        reader, line = csv.reader(io.StringIO(text, newline=""), delimiter=";"), 0
        for record_no, fields in enumerate(reader, 1):
            if record_no > 1:
                expected.append(("a.zip", chunk, record_no, line + 1, 2025, _typed(fields[1], "string"), int(fields[2])))
            line = reader.line_num
    releases = spark.createDataFrame(
        [(1, 2025, "a.zip", "latin1", None)], "release_id long, census_year int, archive string, encoding string, published_at timestamp"
    )
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        found = parse_record_files(f"{tmp_path}/files", releases)
        names = ["archive", "chunk", "record_no", "first_line", "NU_ANO_CENSO", "NO_ENTIDADE", "CO_ENTIDADE"]
        assert spark_rows(found.select(*names)) == normalize(expected)
        parts = spark.read.text(f"{tmp_path}/files").rdd.getNumPartitions()
        assert parts > 10 if split_bytes < 1000 else parts == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_a_quote_that_never_closes_is_set_aside(spark, tmp_path):
    (tmp_path / "files/archive=a.zip/chunk=0").mkdir(parents=True)
    # Made-up rows; the third record's quote stays open to the end of the file.
    (tmp_path / "files/archive=a.zip/chunk=0/f.csv").write_text('CO_ENTIDADE;NO_ENTIDADE\n1;a\n2;b;c\n3;"d\n4;e\n5;f\n')
    records = {r.record_no: (r.first_line, bytes(r.line), r.ended) for r in read_records(spark, f"{tmp_path}/files").collect()}
    assert records == {1: (1, b"CO_ENTIDADE;NO_ENTIDADE", True), 2: (2, b"1;a", True), 3: (3, b"2;b;c", True), 4: (4, b'3;"d', False)}
    releases = spark.createDataFrame(
        [(1, 2025, "a.zip", "utf-8", None)], "release_id long, census_year int, archive string, encoding string, published_at timestamp"
    )
    assert [r.CO_ENTIDADE for r in parse_record_files(f"{tmp_path}/files", releases).collect()] == [1]
    bad = {r.record_no: r.reason for r in spark.table(RECORD_QUARANTINE_TABLE).collect()}
    assert bad == {3: "field count", 4: "open quote"}
