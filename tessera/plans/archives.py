"""Archive jobs: entries, CSV members, sizes, unpacking, direct parsing, fetch log.

Each job takes a ``SparkSession`` and the folder of input tables.  Jobs that
write files (unpacking) put them under a fresh folder of the shared job area
and return their report read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import size_mib
from tessera.operators import fetchlog
from tessera.operators.parse import parse_lines
from tessera.plans.workspace import job_dir
from tessera.sources import archives as zips
from tessera.sources.layout import SCHOOL_FIELD_NAMES
from tessera.sources.tables import read_table


def _blobs(spark, tables_dir):
    return read_table(spark, tables_dir, "archive_blobs")


def _releases(spark, tables_dir):
    return read_table(spark, tables_dir, "census_releases")


def _attempts(spark, tables_dir):
    return read_table(spark, tables_dir, "fetch_attempts")


def list_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of every downloaded archive."""
    return zips.list_members(_blobs(spark, tables_dir))


def select_csv_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV members (case-sensitive ``.csv``) of each archive's latest download."""
    latest = zips.latest_archives(_blobs(spark, tables_dir))
    return zips.csv_members(zips.list_members(latest))


def archive_size_mib(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each downloaded file's size in MiB to one decimal."""
    n_bytes = F.octet_length("content").cast("bigint")
    return _blobs(spark, tables_dir).select(
        "archive", "fetched_at", n_bytes.alias("n_bytes"), size_mib(n_bytes).alias("size_mib")
    )


def unpack_releases(spark: SparkSession, tables_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Stage each release's school member from its latest archive; the report, read back."""
    staging = staging_dir or job_dir(spark, "staging")
    wanted = _releases(spark, tables_dir).select("archive", "member")
    report = zips.unpack_members(wanted, _blobs(spark, tables_dir), f"{staging}/members")
    report.write.mode("overwrite").parquet(f"{staging}/report")
    return spark.read.parquet(f"{staging}/report").select("archive", "member", "n_bytes", "n_lines", "error")


def parse_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows parsed straight out of each release's school member."""
    releases = _releases(spark, tables_dir)
    lines = zips.member_lines(releases.select("archive", "member"), _blobs(spark, tables_dir))
    parsed = parse_lines(lines, releases, dedupe=False)
    return parsed.select("archive", "line_no", *SCHOOL_FIELD_NAMES)


def fetch_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetchlog.fetch_history_summary(_attempts(spark, tables_dir))


def census_fetch_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetchlog.urls_to_resume(_releases(spark, tables_dir), _attempts(spark, tables_dir))


def republished_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetchlog.republished_archives(_attempts(spark, tables_dir))


def release_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each release across the stages: fetched, landed as a ZIP with its member, staged."""
    landed = zips.list_members(zips.latest_archives(_blobs(spark, tables_dir))).filter(F.col("error").isNull())
    return fetchlog.release_coverage(
        _releases(spark, tables_dir),
        _attempts(spark, tables_dir),
        landed,
        read_table(spark, tables_dir, "school_lines"),
    )
