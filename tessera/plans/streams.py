"""Streaming jobs over the staged-lines table, drained to completion.

Each job streams the ``school_lines`` Parquet of the tables folder with an
``availableNow`` trigger, waits until every file is processed, and returns
its sink read back.  The checkpoint and sink folders live in a fresh folder
of the shared job area; pass the same folders again to resume a stopped run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.workspace import job_dir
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

LATEST_STATE_TABLE = "census_schools_streamed"


def _stream(spark, tables_dir):
    # A stream reads a folder or a pattern; the pattern also matches a table that is a single file.
    return staged_line_stream(spark, f"{tables_dir.rstrip('/')}/school_lines[.]parquet")


def run_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> str:
    """Drain the staged lines into a rows sink and a quarantine sink; returns the folder."""
    folder = folder or job_dir(spark, "stream_ingest")
    releases = read_table(spark, tables_dir, "census_releases")
    query = start_ingest(_stream(spark, tables_dir), releases, f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return folder


def _empty_like(spark, ddl):
    return spark.createDataFrame([], ddl)


def stream_census_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows written by the streaming ingest once the stream is drained."""
    folder = run_ingest(spark, tables_dir)
    rows = ingested(spark, f"{folder}/out", "rows")
    return rows if rows is not None else _empty_like(spark, "archive string")


def stream_quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad lines diverted by the streaming ingest once the stream is drained."""
    folder = run_ingest(spark, tables_dir)
    bad = ingested(spark, f"{folder}/out", "quarantine")
    return bad if bad is not None else _empty_like(spark, "archive string")


def stream_daily_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running data-line counts per staging day and archive, after draining."""
    folder = job_dir(spark, "stream_daily_counts")
    query = start_daily_line_counts(_stream(spark, tables_dir), f"{folder}/counts", f"{folder}/checkpoint")
    query.awaitTermination()
    return daily_line_counts(spark, f"{folder}/counts")


def stream_latest_school_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current census maintained from the stream, after draining."""
    folder = job_dir(spark, "stream_latest_state")
    releases = read_table(spark, tables_dir, "census_releases")
    spark.sql(f"DROP TABLE IF EXISTS {LATEST_STATE_TABLE}")
    query = start_latest_state(
        _stream(spark, tables_dir), releases, LATEST_STATE_TABLE, f"{folder}/headers", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    settle_releases(spark, LATEST_STATE_TABLE)
    return spark.table(LATEST_STATE_TABLE).select(*SCHOOL_FIELD_NAMES, F.col("release_id"))
