"""Loading staged chunks incrementally, each chunk exactly once.

A target folder holds three tables:

* ``rows/batch_id=<id>``: parsed rows appended by one run;
* ``chunks/batch_id=<id>``: the ``(archive, member, chunk)`` keys that run loaded;
* ``commits``: one row per finished run, appended last.

A run is visible only once its commit row exists.  A run stopped before that
leaves folders nobody reads, and the next run loads the same chunks again
under a new batch id, so every chunk is loaded once whatever stops when.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.parse import CHUNK_KEYS, parse_lines


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def committed_batches(spark: SparkSession, target: str) -> list[str]:
    """Ids of finished runs (one per run, so the list stays small)."""
    commits = f"{target}/commits"
    if not _exists(spark, commits):
        return []
    return [r["batch_id"] for r in spark.read.parquet(commits).select("batch_id").collect()]


def loaded_chunks(spark: SparkSession, target: str) -> DataFrame:
    batches = committed_batches(spark, target)
    if not batches:
        return spark.createDataFrame([], "archive string, member string, chunk int")
    return (
        spark.read.parquet(f"{target}/chunks")
        .filter(F.col("batch_id").isin(batches))
        .select(*CHUNK_KEYS)
    )


def loaded_rows(spark: SparkSession, target: str) -> DataFrame | None:
    """The rows of finished runs, or None before the first one."""
    batches = committed_batches(spark, target)
    if not batches:
        return None
    return spark.read.parquet(f"{target}/rows").filter(F.col("batch_id").isin(batches)).drop("batch_id")


def load_new_chunks(lines: DataFrame, releases: DataFrame, target: str) -> int:
    """Parse and append the chunks of ``lines`` not yet loaded; returns how many."""
    spark = lines.sparkSession
    target = target.rstrip("/")
    chunks = lines.select(*CHUNK_KEYS).distinct().join(loaded_chunks(spark, target), CHUNK_KEYS, "left_anti")
    chunks = chunks.cache()
    n_chunks = chunks.count()
    if n_chunks == 0:
        chunks.unpersist()
        return 0
    batch_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    new_lines = lines.join(F.broadcast(chunks) if n_chunks <= 100_000 else chunks, CHUNK_KEYS, "left_semi")
    rows = parse_lines(new_lines, releases)
    rows.write.mode("overwrite").parquet(f"{target}/rows/batch_id={batch_id}")
    chunks.write.mode("overwrite").parquet(f"{target}/chunks/batch_id={batch_id}")
    commit = spark.createDataFrame(
        [(batch_id, n_chunks, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "batch_id string, n_chunks bigint, committed_at timestamp_ntz",
    )
    commit.coalesce(1).write.mode("append").parquet(f"{target}/commits")
    chunks.unpersist()
    return n_chunks
