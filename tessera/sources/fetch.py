"""Downloading archives into landing storage as a Spark job.

The manifest's URLs are spread over tasks; each task streams its bodies to
landing storage under a temporary name, hashing as it goes, and renames the
file only once the body is complete, so an error status or a broken transfer
never leaves a partial file.  Certificates are verified by the default
opener; credentials and extra headers come from the caller.
"""

from __future__ import annotations

import hashlib
import ssl
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.archives import COPY_BYTES, _arrow_schema, spread
from tessera.shipping import ship_by_value

ship_by_value(__name__)

FETCH_SCHEMA = "url string, archive string, http_status int, n_bytes bigint, sha256 string, path string, error string"


class FetchFailed(RuntimeError):
    """Raised after a fetch run when some URLs could not be downloaded."""

    def __init__(self, failed: list[tuple[str, str]]):
        self.failed = failed
        listing = "; ".join(f"{url} ({why})" for url, why in failed)
        super().__init__(f"{len(failed)} URL(s) failed: {listing}")


def https_opener(url: str, headers: dict[str, str] | None, timeout: float):
    """Open ``url`` with certificate verification; returns ``(status, stream)``.

    HTTP error statuses are returned, not raised; network errors raise.
    """
    request = urllib.request.Request(url, headers=dict(headers or {}))
    context = ssl.create_default_context()
    try:
        response = urllib.request.urlopen(request, timeout=timeout, context=context)
    except urllib.error.HTTPError as err:
        return err.code, err
    return response.status, response


def archive_name(url: str) -> str:
    """The text after the URL's last slash."""
    return url.rsplit("/", 1)[-1]


def _land(stream, target: str) -> tuple[int, str]:
    """Write the whole body and rename it; raise if it is shorter or longer than its header says."""
    from pyarrow import fs

    filesystem, final = fs.FileSystem.from_uri(target)
    temp = f"{final}.tmp-{uuid.uuid4().hex}"
    filesystem.create_dir(final.rsplit("/", 1)[0], recursive=True)
    digest = hashlib.sha256()
    n = 0
    try:
        with filesystem.open_output_stream(temp) as dst:
            while True:
                block = stream.read(COPY_BYTES)
                if not block:
                    break
                dst.write(block)
                digest.update(block)
                n += len(block)
        declared = (getattr(stream, "headers", None) or {}).get("Content-Length")
        if declared is not None and int(declared) != n:
            raise OSError(f"{n} of {declared} bytes arrived")
    except BaseException:
        try:
            filesystem.delete_file(temp)
        except OSError:
            pass
        raise
    filesystem.move(temp, final)
    return n, digest.hexdigest()


def fetch_archives(
    urls: DataFrame,
    landing_dir: str,
    opener: Callable | None = None,
    headers: dict[str, str] | None = None,
    timeout: float = 600,
) -> DataFrame:
    """Download each distinct ``url`` to ``landing_dir/<archive>``.

    One row per URL: ``url, archive, http_status, n_bytes, sha256, path,
    error``; size and checksum only for status 200.  ``opener(url, headers,
    timeout)`` returns ``(status, stream)``; the default verifies certificates.
    The result is computed once per action; callers persist or write it.
    """
    landing_dir = landing_dir.rstrip("/")
    opener = opener or https_opener
    distinct = urls.select("url").filter(F.col("url").isNotNull()).distinct()

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for batch in batches:
            for url in batch.column("url").to_pylist():
                row = dict(url=url, archive=archive_name(url), http_status=None, n_bytes=None,
                           sha256=None, path=None, error=None)
                try:
                    status, stream = opener(url, headers, timeout)
                    row["http_status"] = status
                    if status == 200:
                        target = f"{landing_dir}/{row['archive']}"
                        row["n_bytes"], row["sha256"] = _land(stream, target)
                        row["path"] = target
                    else:
                        row["error"] = f"HTTP {status}"
                    close = getattr(stream, "close", None)
                    if close:
                        close()
                except Exception as err:  # a failed URL is reported, the others go on
                    row.update(n_bytes=None, sha256=None, path=None, error=f"{type(err).__name__}: {err}")
                out.append(row)
        yield pa.RecordBatch.from_pylist(out, schema=_arrow_schema(FETCH_SCHEMA))

    return spread(distinct, ["url"]).mapInArrow(fetch, FETCH_SCHEMA)


def raise_for_failures(report: DataFrame) -> None:
    """Raise ``FetchFailed`` naming every URL of ``report`` without a complete download."""
    failed = [
        (r["url"], r["error"] or f"HTTP {r['http_status']}")
        for r in report.filter(F.col("path").isNull()).select("url", "error", "http_status").collect()
    ]
    if failed:
        raise FetchFailed(sorted(failed))


def fetch_all(urls: DataFrame, landing_dir: str, report_dir: str, opener: Callable | None = None) -> DataFrame:
    """Download every URL and store the report in the new folder ``report_dir``.

    Raises ``FetchFailed`` after that if a URL failed, so the report is there either way.
    """
    fetch_archives(urls, landing_dir, opener).write.parquet(report_dir)
    report = urls.sparkSession.read.schema(FETCH_SCHEMA).parquet(report_dir)
    raise_for_failures(report)
    return report
