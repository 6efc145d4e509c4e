"""End-to-end runs: fetch, unpack, stage, parse and publish.

``backfill`` brings every release of a manifest through the whole chain in one
run: downloads land in a landing folder, each release's school member is
staged from its landed archive, staged members are read back in parallel
splits and parsed, and the current census is published once with the
catalog swap.  Releases that fail to fetch or unpack are reported and
skipped.  Landed and staged files are reused by a rerun with the same
folders, so a stopped run picks up where it stopped.

``daily_run`` is the scheduled entry point for one run date: it brings the
releases published up to that date through the same chain.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.current import current_census
from tessera.sinks.tables import publish_table
from tessera.plans.workspace import path_exists
from tessera.sources.archives import read_staged_lines, unpack_members
from tessera.sources.fetch import FETCH_SCHEMA, fetch_archives

CURRENT_TABLE = "census_schools"


def _landed(report: DataFrame) -> DataFrame:
    return report.filter(F.col("path").isNotNull()).select(
        "archive", "path", F.current_timestamp().cast("timestamp_ntz").alias("fetched_at")
    )


def fetch_new(
    spark: SparkSession,
    releases: DataFrame,
    work_dir: str,
    opener: Callable | None = None,
    headers: dict[str, str] | None = None,
) -> DataFrame:
    """Download the archives that earlier runs in ``work_dir`` have not landed; one report row per URL."""
    reports, urls = f"{work_dir}/reports/fetch", releases.select("url").distinct()
    if path_exists(spark, reports):
        landed = spark.read.schema(FETCH_SCHEMA).parquet(reports).filter(F.col("path").isNotNull()).select("url")
        urls = urls.join(landed, "url", "left_anti")
    fetch_archives(urls, f"{work_dir}/landing", opener, headers).write.mode("append").parquet(reports)
    rows = spark.read.schema(FETCH_SCHEMA).parquet(reports).join(releases.select("url").distinct(), "url", "left_semi")
    best = rows.groupBy("url").agg(F.max_by(F.struct(*rows.columns), F.col("path").isNotNull()).alias("r"))
    return best.select("r.*")


def backfill(
    spark: SparkSession,
    releases: DataFrame,
    work_dir: str,
    opener: Callable | None = None,
    headers: dict[str, str] | None = None,
    table: str = CURRENT_TABLE,
) -> tuple[DataFrame, DataFrame]:
    """Run the chain for every release; returns (published table, per-release report)."""
    work_dir = work_dir.rstrip("/")
    fetched = fetch_new(spark, releases, work_dir, opener, headers)
    wanted = releases.select("archive", "member").distinct()
    unpacked = unpack_members(wanted, _landed(fetched), f"{work_dir}/staging")
    unpacked.write.mode("overwrite").parquet(f"{work_dir}/reports/unpack")
    unpacked = spark.read.parquet(f"{work_dir}/reports/unpack")
    lines = read_staged_lines(unpacked)
    ok = unpacked.filter(F.col("error").isNull()).select("archive")
    chosen = releases.join(ok, "archive", "left_semi")
    published = publish_table(current_census(lines, chosen), table)
    report = (
        releases.select("release_id", "census_year", "url", "archive", "member")
        .dropDuplicates(["release_id"])
        .join(fetched.select("url", "http_status", F.col("error").alias("fetch_error")), "url", "left")
        .join(unpacked.select("archive", "member", "n_lines", F.col("error").alias("unpack_error")), ["archive", "member"], "left")
    )
    return published, report


def daily_run(
    spark: SparkSession,
    releases: DataFrame,
    run_date: dt.date | str,
    work_dir: str,
    opener: Callable | None = None,
    headers: dict[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The scheduled run for ``run_date``: releases published before the end of that day."""
    day = dt.date.fromisoformat(str(run_date))
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    due = releases.filter(F.col("published_at") < F.lit(end.isoformat()).cast("timestamp_ntz"))
    return backfill(spark, due, work_dir, opener, headers)
