"""Streaming ingest across a stop and restart, with replayed files arriving later."""

import os

from pyspark.sql import functions as F

from helpers import spark_rows
from tessera.operators.current import current_census
from tessera.operators.parse import parse_lines, quarantine_lines
from tessera.plans.streams import stream_daily_line_counts, stream_latest_school_state
from tessera.sources.layout import SCHOOL_FIELD_NAMES
from tessera.sources.tables import read_table
from tessera.streaming.staged import (
    daily_line_counts,
    ingested,
    settle_releases,
    staged_line_stream,
    start_daily_line_counts,
    start_ingest,
    start_latest_state,
)


def _feed(lines, folder, name, condition):
    """Write rows to one Parquet file and move it into the watched folder at once."""
    staging = f"{folder}_staging/{name}"
    lines.filter(condition).coalesce(1).write.mode("overwrite").parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
    os.rename(f"{staging}/{part}", f"{folder}/{name}.parquet")


def _table_of_files(spark, tables, folder):
    """The tables with their staged lines split over several files."""
    read_table(spark, tables, "census_releases").write.parquet(f"{folder}/census_releases.parquet")
    read_table(spark, tables, "school_lines").repartition(3).write.parquet(f"{folder}/school_lines.parquet")


def test_ingest_survives_restart_and_replays(spark, odd, scratch_dir):
    lines = read_table(spark, odd, "school_lines")
    releases = read_table(spark, odd, "census_releases")
    source, out, ckpt = f"{scratch_dir}/source", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    cut = "2026-06-01"
    _feed(lines, source, "part1", F.col("staged_at") < cut)
    start_ingest(staged_line_stream(spark, source), releases, out, ckpt).awaitTermination()
    # The run stops here; later chunks and a replay of earlier rows arrive afterwards.
    _feed(lines, source, "part2", F.col("staged_at") >= cut)
    _feed(lines, source, "part3_replay", F.col("line_no") % 7 == 0)
    start_ingest(staged_line_stream(spark, source), releases, out, ckpt).awaitTermination()
    assert spark_rows(ingested(spark, out, "rows")) == spark_rows(parse_lines(lines, releases))
    assert spark_rows(ingested(spark, out, "quarantine")) == spark_rows(quarantine_lines(lines, releases))


def test_daily_line_counts_with_old_chunks_last(spark, odd, scratch_dir):
    lines = read_table(spark, odd, "school_lines")
    source = f"{scratch_dir}/source"
    newest = F.col("staged_at") >= "2026-06-01"
    for name, part in (("newest", newest), ("older", ~newest), ("replay", F.col("line_no") % 5 == 0)):
        _feed(lines, source, name, part)
        stream = staged_line_stream(spark, source)
        start_daily_line_counts(stream, f"{scratch_dir}/counts", f"{scratch_dir}/ckpt").awaitTermination()
    want = (
        lines.filter("line_no > 1")
        .dropDuplicates(["archive", "member", "chunk", "line_no"])
        .groupBy(F.to_date("staged_at").alias("day"), "archive")
        .count()
    )
    assert spark_rows(daily_line_counts(spark, f"{scratch_dir}/counts")) == spark_rows(want)


def test_daily_line_counts_of_a_table_in_several_files(spark, odd, scratch_dir):
    _table_of_files(spark, odd, scratch_dir)
    counts = spark_rows(stream_daily_line_counts(spark, scratch_dir))
    assert len(counts) > 1
    assert counts == spark_rows(stream_daily_line_counts(spark, odd))


def test_latest_state_of_a_table_in_several_files(spark, sf001, scratch_dir):
    _table_of_files(spark, sf001, scratch_dir)
    want = current_census(read_table(spark, sf001, "school_lines"), read_table(spark, sf001, "census_releases"))
    rows = spark_rows(stream_latest_school_state(spark, scratch_dir))
    assert len(rows) > 100
    assert rows == spark_rows(want.select(*SCHOOL_FIELD_NAMES, "release_id"))


def test_latest_state_with_headers_after_their_lines(spark, odd, scratch_dir):
    lines, releases = (read_table(spark, odd, name) for name in ("school_lines", "census_releases"))
    source, table = f"{scratch_dir}/source", "census_schools_late_headers"
    early = (F.col("line_no") > 1) & (F.col("line_no") % 2 == 0)
    for name, part in (("early", early), ("headers", F.col("line_no") == 1), ("rest", ~early)):
        _feed(lines, source, name, part)
        stream = staged_line_stream(spark, source)
        start_latest_state(stream, releases, table, f"{scratch_dir}/headers", f"{scratch_dir}/ckpt").awaitTermination()
    settle_releases(spark, table)
    columns = [*SCHOOL_FIELD_NAMES, "release_id"]
    assert spark_rows(spark.table(table).select(*columns)) == spark_rows(current_census(lines, releases).select(*columns))
