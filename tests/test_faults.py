"""Situations that once lost or broke data: growing tables, long quoted fields, cut downloads, other time zones."""

from __future__ import annotations

import io

import pytest
from pyspark.sql import functions as F

from tessera.functions.delimited import split_fields
from tessera.operators.parse import parse_lines
from tessera.operators.quality import infer_types, null_token_profile
from tessera.plans.pipeline import fetch_new
from tessera.sources.fetch import FetchFailed, fetch_all
from tessera.sources.tables import read_table


def test_table_that_gains_a_file(spark, odd, scratch_dir):
    lines, releases = read_table(spark, odd, "school_lines"), read_table(spark, odd, "census_releases")
    first = F.col("archive").contains("2020")
    lines.filter(first).write.parquet(f"{scratch_dir}/lines")
    before = parse_lines(spark.read.parquet(f"{scratch_dir}/lines"), releases).count()
    lines.filter(~first).write.mode("append").parquet(f"{scratch_dir}/lines")
    after = parse_lines(spark.read.parquet(f"{scratch_dir}/lines"), releases).count()
    assert after > before
    assert after == parse_lines(lines, releases).count()


def test_long_quoted_field(spark):
    text = 'a;"' + '""' * 100_000 + ';";b'
    assert spark.range(1).select(F.size(split_fields(F.lit(text)))).first()[0] == 3


def test_header_without_lines_is_reported(spark):
    """The archive and its columns are made up for the test."""
    lines = spark.createDataFrame(
        [("x.zip", "m.csv", 1, 1, bytearray(b"NU_ANO_CENSO;ONLY_NAMED\r"), None)],
        "archive string, member string, chunk int, line_no bigint, line binary, staged_at timestamp_ntz",
    )
    releases = spark.createDataFrame([("x.zip", 1, 2020, "latin1", None)], "archive string, release_id bigint, census_year int, encoding string, published_at timestamp_ntz")
    assert {(r.column_name, r.data_type) for r in infer_types(lines, releases).collect()} == {("NU_ANO_CENSO", "string"), ("ONLY_NAMED", "string")}
    assert {(r.column_name, r.n_values) for r in null_token_profile(lines, releases).collect()} == {("NU_ANO_CENSO", 0), ("ONLY_NAMED", 0)}


def test_cut_download_fails_and_landed_files_are_not_fetched_again(spark, scratch_dir):
    class Body(io.BytesIO):
        headers = {"Content-Length": "10"}

    def cut(url, headers, timeout):
        return 200, Body(b"x" * (3 if "cut" in url else 10))

    def refuse(url, headers, timeout):
        raise AssertionError("asked again")

    urls = lambda *names: spark.createDataFrame([(f"https://example.org/{n}",) for n in names], "url string")
    report = {r.archive: r for r in fetch_new(spark, urls("whole.zip", "cut.zip"), f"file:{scratch_dir}", cut).collect()}
    assert report["whole.zip"].n_bytes == 10 and report["cut.zip"].path is None and "3 of 10" in report["cut.zip"].error
    again = fetch_new(spark, urls("whole.zip"), f"file:{scratch_dir}", refuse).collect()
    assert [r.n_bytes for r in again] == [10]


def test_failed_url_ends_the_run_after_the_report(spark, scratch_dir):
    """The addresses are made up for the test."""

    def some(url, headers, timeout):
        return (404, io.BytesIO(b"")) if "gone" in url else (200, io.BytesIO(b"x"))

    urls = spark.createDataFrame([("https://example.org/here.zip",), ("https://example.org/gone.zip",)], "url string")
    with pytest.raises(FetchFailed, match="gone.zip"):
        fetch_all(urls, f"file:{scratch_dir}/landing", f"file:{scratch_dir}/report", some)
    report = spark.read.parquet(f"{scratch_dir}/report").collect()
    assert {(r.archive, r.http_status, r.n_bytes) for r in report} == {("here.zip", 200, 1), ("gone.zip", 404, None)}
