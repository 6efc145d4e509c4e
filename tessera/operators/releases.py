"""The release manifest: charsets, authoritative releases, coverage.

``census_releases`` lists every published archive with its census year,
school-file member, charset label and publication time.  A year can be
re-released; the release published last is authoritative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.charsets import canonical_charset


def distinct_releases(releases: DataFrame) -> DataFrame:
    """One row per release_id; repeated manifest rows are identical copies."""
    return releases.dropDuplicates(["release_id"])


def release_charsets(releases: DataFrame) -> DataFrame:
    """(release_id, census_year, archive, charset) with canonical charset names."""
    return distinct_releases(releases).select(
        "release_id",
        "census_year",
        "archive",
        canonical_charset("encoding").alias("charset"),
    )


def archive_charsets(releases: DataFrame) -> DataFrame:
    """(archive, charset, census_year, release_id): one row per archive.

    If an archive were listed by several releases, the latest-published one
    decides, so joining lines to this table never multiplies them.
    """
    order = F.struct("published_at", "release_id")
    return (
        releases.select(
            "archive",
            "release_id",
            "census_year",
            "published_at",
            canonical_charset("encoding").alias("charset"),
        )
        .groupBy("archive")
        .agg(
            F.max_by("charset", order).alias("charset"),
            F.max_by("census_year", order).alias("census_year"),
            F.max_by("release_id", order).alias("release_id"),
        )
    )


def latest_release_per_year(releases: DataFrame) -> DataFrame:
    """Per census year, the release published last (ties: larger release_id)."""
    order = F.struct("published_at", "release_id")
    return (
        distinct_releases(releases)
        .groupBy("census_year")
        .agg(
            F.max_by("release_id", order).alias("release_id"),
            F.max_by("archive", order).alias("archive"),
            F.max_by("member", order).alias("member"),
            F.max_by(canonical_charset("encoding"), order).alias("charset"),
            F.count("release_id").alias("n_releases"),
        )
    )


# Reference SQL (DuckDB dialect) over the raw manifest, used by the tests.
RELEASE_CHARSETS_SQL = """
SELECT DISTINCT release_id, census_year, archive,
       CASE lower(trim(encoding))
            WHEN 'latin1' THEN 'ISO-8859-1' WHEN 'latin-1' THEN 'ISO-8859-1'
            WHEN 'iso-8859-1' THEN 'ISO-8859-1' WHEN 'iso_8859_1' THEN 'ISO-8859-1' WHEN 'l1' THEN 'ISO-8859-1'
            WHEN 'utf-8' THEN 'UTF-8' WHEN 'utf8' THEN 'UTF-8'
            WHEN 'cp1252' THEN 'windows-1252' WHEN 'windows-1252' THEN 'windows-1252'
       END AS charset
FROM census_releases
"""

LATEST_RELEASE_PER_YEAR_SQL = """
WITH r AS (SELECT DISTINCT * FROM census_releases),
     ranked AS (SELECT census_year, release_id, archive,
                       row_number() OVER (PARTITION BY census_year ORDER BY published_at DESC, release_id DESC) AS k,
                       count(*) OVER (PARTITION BY census_year) AS n_releases
                FROM r)
SELECT census_year, release_id, archive, n_releases FROM ranked WHERE k = 1
"""
