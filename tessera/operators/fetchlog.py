"""The download log: summaries, resumable URL lists, republished files, coverage.

``fetch_attempts`` has one row per download attempt (repeated log rows are
identical copies of one attempt).  An attempt is complete when it got status
200 with both a size and a checksum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.releases import distinct_releases


def attempts_once(attempts: DataFrame) -> DataFrame:
    """One row per attempt_id."""
    return attempts.dropDuplicates(["attempt_id"])


def is_complete() -> Column:
    return (F.col("http_status") == 200) & F.col("n_bytes").isNotNull() & F.col("sha256").isNotNull()


def fetch_history_summary(attempts: DataFrame) -> DataFrame:
    """Per URL: attempts, complete downloads, HTTP errors, no responses, incomplete 200s."""
    status = F.col("http_status")
    return attempts_once(attempts).groupBy("url").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(is_complete()).alias("n_complete"),
        F.count_if(status >= 400).alias("n_http_error"),
        F.count_if(status.isNull()).alias("n_no_response"),
        F.count_if((status == 200) & ~is_complete()).alias("n_incomplete"),
        F.min("attempted_at").alias("first_attempted_at"),
        F.max("attempted_at").alias("last_attempted_at"),
    )


def urls_to_resume(releases: DataFrame, attempts: DataFrame) -> DataFrame:
    """Manifest URLs with no complete attempt, with their last attempt's outcome."""
    urls = releases.select("url").distinct()
    log = attempts_once(attempts).join(urls, "url", "left_semi")
    order = F.struct("attempted_at", "attempt_id")
    per_url = log.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max("attempted_at").alias("last_attempted_at"),
        F.max_by("http_status", order).alias("last_status"),
        F.max_by("error", order).alias("last_error"),
        F.max(is_complete()).alias("_complete"),
    )
    return (
        urls.join(per_url, "url", "left")
        .filter(~F.coalesce(F.col("_complete"), F.lit(False)))
        .select(
            "url",
            F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"),
            "last_attempted_at",
            "last_status",
            "last_error",
        )
    )


def republished_archives(attempts: DataFrame) -> DataFrame:
    """URLs whose complete downloads carry two or more distinct checksums."""
    complete = attempts_once(attempts).filter(is_complete())
    order = F.struct("attempted_at", "attempt_id")
    return (
        complete.groupBy("url")
        .agg(
            F.count_distinct("sha256").alias("n_versions"),
            F.max_by("sha256", order).alias("latest_sha256"),
            F.max_by("n_bytes", order).alias("latest_n_bytes"),
        )
        .filter(F.col("n_versions") >= 2)
    )


def release_coverage(
    releases: DataFrame,
    attempts: DataFrame,
    landed_members: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Per release: fetched, landed as a ZIP holding its member, staged data lines.

    ``landed_members`` lists the entries of each archive's latest download
    (``archive, member``); ``lines`` are the staged lines.
    """
    rel = distinct_releases(releases).select("release_id", "census_year", "archive", "url", "member")
    fetched = attempts_once(attempts).filter(is_complete()).select("url").distinct().withColumn("fetched", F.lit(True))
    landed = landed_members.select("archive", "member").distinct().withColumn("landed", F.lit(True))
    staged = (
        lines.filter(F.col("line_no") != 1)
        .select("archive", "member", "chunk", "line_no")
        .distinct()
        .groupBy("archive")
        .agg(F.count(F.lit(1)).alias("staged_lines"))
    )
    return (
        rel.join(fetched, "url", "left")
        .join(landed, ["archive", "member"], "left")
        .join(staged, "archive", "left")
        .select(
            "release_id",
            "census_year",
            "archive",
            F.coalesce("fetched", F.lit(False)).alias("fetched"),
            F.coalesce("landed", F.lit(False)).alias("landed"),
            F.coalesce("staged_lines", F.lit(0)).cast("bigint").alias("staged_lines"),
        )
    )


# Reference SQL (DuckDB dialect) over the raw log, used by the tests.
FETCH_HISTORY_SUMMARY_SQL = """
SELECT url,
       count(*) AS n_attempts,
       count(*) FILTER (WHERE http_status = 200 AND n_bytes IS NOT NULL AND sha256 IS NOT NULL) AS n_complete,
       count(*) FILTER (WHERE http_status >= 400) AS n_http_error,
       count(*) FILTER (WHERE http_status IS NULL) AS n_no_response,
       count(*) FILTER (WHERE http_status = 200 AND (n_bytes IS NULL OR sha256 IS NULL)) AS n_incomplete,
       min(attempted_at) AS first_attempted_at,
       max(attempted_at) AS last_attempted_at
FROM (SELECT DISTINCT * FROM fetch_attempts)
GROUP BY url
"""

URLS_TO_RESUME_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
     m AS (SELECT DISTINCT url FROM census_releases),
     done AS (SELECT DISTINCT url FROM a WHERE http_status = 200 AND n_bytes IS NOT NULL AND sha256 IS NOT NULL),
     last AS (SELECT url, http_status, error,
                     row_number() OVER (PARTITION BY url ORDER BY attempted_at DESC, attempt_id DESC) AS r
              FROM a)
SELECT m.url,
       (SELECT count(*) FROM a WHERE a.url = m.url) AS n_attempts,
       (SELECT max(attempted_at) FROM a WHERE a.url = m.url) AS last_attempted_at,
       last.http_status AS last_status,
       last.error AS last_error
FROM m
LEFT JOIN last ON last.url = m.url AND last.r = 1
WHERE m.url NOT IN (SELECT url FROM done)
"""

REPUBLISHED_ARCHIVES_SQL = """
WITH c AS (SELECT DISTINCT * FROM fetch_attempts
           WHERE http_status = 200 AND n_bytes IS NOT NULL AND sha256 IS NOT NULL),
     last AS (SELECT url, sha256, n_bytes,
                     row_number() OVER (PARTITION BY url ORDER BY attempted_at DESC, attempt_id DESC) AS r
              FROM c)
SELECT c.url, count(DISTINCT c.sha256) AS n_versions,
       any_value(last.sha256) AS latest_sha256, any_value(last.n_bytes) AS latest_n_bytes
FROM c JOIN last ON last.url = c.url AND last.r = 1
GROUP BY c.url
HAVING count(DISTINCT c.sha256) >= 2
"""
