"""Structured Streaming over staged lines.

Staged lines land as Parquet files in a folder; a file-source stream picks
them up in arrival order.  Progress and operator state live in the query's
checkpoint folder, so a stopped query resumes where it left off.

* Every query first drops replayed lines.  The keys of the lines seen so far are
  kept in a folder partitioned by archive, and a batch is compared with the keys
  of its own archives only, so a line counts once however late it or its replay
  arrives.  Batches write to folders named by their id, so a batch repeated
  after a failure overwrites its own output.
* ``start_ingest`` parses each micro-batch and writes the typed rows and the bad
  lines to two sinks.  Chunk headers are kept in a small side table because a
  chunk's header may arrive in an earlier batch than its data lines.
* ``start_daily_line_counts`` counts lines per staging day and archive.
* ``start_latest_state`` upserts each batch into the current census table.  Lines that
  arrive before their chunk's header wait for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.dedup import latest_by_key
from tessera.operators.parse import CHUNK_KEYS, LINE_KEYS, parse_lines, quarantine_lines
from tessera.operators.releases import distinct_releases
from tessera.plans.workspace import materialize, path_exists
from tessera.sinks.tables import publish_table
from tessera.sources.layout import SCHOOL_FIELD_NAMES

LINES_SCHEMA = "archive string, member string, chunk int, line_no bigint, line binary, staged_at timestamp_ntz"


def staged_line_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of staged-line rows from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _new_lines(batch: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """The batch's lines that no earlier batch held, once each; their keys are added to ``seen_dir``."""
    spark = batch.sparkSession
    lines = batch.dropDuplicates(LINE_KEYS)
    if path_exists(spark, seen_dir):
        seen = spark.read.parquet(seen_dir).filter(F.col("batch_id") < batch_id)
        seen = seen.join(materialize(lines.select("archive").distinct(), "sides"), "archive", "left_semi")
        lines = lines.join(seen.select(*LINE_KEYS), LINE_KEYS, "left_anti")
    lines = materialize(lines, "stream_batches")
    keys = lines.select(*LINE_KEYS).write.mode("overwrite").partitionBy("archive")
    keys.parquet(f"{seen_dir}/batch_id={batch_id}")
    return lines


def _with_waiting(lines: DataFrame, batch_id: int, heads: DataFrame, waiting_dir: str) -> DataFrame:
    """``lines`` and those of earlier batches whose chunk's header is among ``lines``.

    ``heads`` are all headers so far.  The lines of chunks without one are added to ``waiting_dir``.
    """
    spark = lines.sparkSession
    early = lines.join(heads.select(*CHUNK_KEYS), CHUNK_KEYS, "left_anti")
    early.write.mode("overwrite").parquet(f"{waiting_dir}/batch_id={batch_id}")
    waiting = spark.read.schema(lines.schema).parquet(waiting_dir).filter(F.col("batch_id") < batch_id).drop("batch_id")
    now = lines.filter(F.col("line_no") == 1).select(*CHUNK_KEYS)
    return lines.unionByName(waiting.join(now, CHUNK_KEYS, "left_semi"))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_ingest(
    stream: DataFrame,
    releases: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse arriving lines into ``target/rows``; bad lines go to ``target/quarantine``."""
    target = target.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = _new_lines(batch, batch_id, f"{target}/seen")
        heads = batch.filter(F.col("line_no") == 1).select(*LINE_KEYS, "line")
        heads.write.mode("overwrite").parquet(f"{target}/headers/batch_id={batch_id}")
        all_heads = spark.read.parquet(f"{target}/headers").select(*LINE_KEYS, "line")
        rows = parse_lines(batch, releases, dedupe=False, header_lines=all_heads)
        rows.write.mode("overwrite").parquet(f"{target}/rows/batch_id={batch_id}")
        bad = quarantine_lines(batch, releases, dedupe=False, header_lines=all_heads)
        bad.write.mode("overwrite").parquet(f"{target}/quarantine/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def ingested(spark: SparkSession, target: str, sink: str = "rows") -> DataFrame | None:
    """A sink of ``start_ingest`` read back without its batch column."""
    path = f"{target.rstrip('/')}/{sink}"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).drop("batch_id")


def start_daily_line_counts(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Count data lines per (staging day, archive), replays once; read with ``daily_line_counts``."""
    target = target.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = _new_lines(batch, batch_id, f"{target}/seen").filter(F.col("line_no") > 1)
        counts = lines.groupBy(F.to_date("staged_at").alias("day"), "archive").agg(F.count(F.lit(1)).alias("n_lines"))
        counts.write.mode("overwrite").parquet(f"{target}/counts/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def daily_line_counts(spark: SparkSession, target: str) -> DataFrame:
    """``day, archive, n_lines`` over all batches that ``start_daily_line_counts`` has written."""
    counts = spark.read.parquet(f"{target.rstrip('/')}/counts")
    return counts.groupBy("day", "archive").agg(F.sum("n_lines").alias("n_lines"))


def start_latest_state(
    stream: DataFrame,
    releases: DataFrame,
    table: str,
    headers_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep catalog ``table`` at the latest row of every (year, school) in the lines seen so far.

    A later-published release replaces a school's row; schools that it has not
    brought yet keep theirs until ``settle_releases`` is called, once the release
    has fully arrived.  The merge is idempotent, so a repeated batch leaves the
    table as it was.
    """
    order_cols = ["published_at", "release_id", "chunk", "line_no"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = _new_lines(batch, batch_id, f"{headers_dir}_seen").select(*LINE_KEYS, "line")
        batch.filter(F.col("line_no") == 1).write.mode("overwrite").parquet(f"{headers_dir}/batch_id={batch_id}")
        heads = spark.read.parquet(headers_dir).select(*LINE_KEYS, "line")
        batch = _with_waiting(batch, batch_id, heads, f"{headers_dir}_waiting")
        rel = materialize(distinct_releases(releases).select("archive", "release_id", "published_at"), "sides")
        parsed = parse_lines(batch, releases, dedupe=False, header_lines=heads).join(rel, "archive")
        rows = parsed.filter(F.col("NU_ANO_CENSO").isNotNull() & F.col("CO_ENTIDADE").isNotNull()).select(
            *SCHOOL_FIELD_NAMES, *order_cols
        )
        if spark.catalog.tableExists(table):
            rows = spark.table(table).select(*SCHOOL_FIELD_NAMES, *order_cols).unionByName(rows)
        publish_table(latest_by_key(rows, ["NU_ANO_CENSO", "CO_ENTIDADE"], order_cols), table)

    writer = stream.writeStream.foreachBatch(write_batch)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def settle_releases(spark: SparkSession, table: str) -> None:
    """Drop the rows of each census year that are not from its latest-published release in ``table``."""
    rows = spark.table(table)
    latest = rows.groupBy("NU_ANO_CENSO").agg(F.max(F.struct("published_at", "release_id")).alias("_latest"))
    kept = rows.join(materialize(latest, "sides"), "NU_ANO_CENSO").filter(
        F.struct("published_at", "release_id") == F.col("_latest")
    )
    publish_table(kept.select(*rows.columns), table)


__all__ = [
    "daily_line_counts",
    "ingested",
    "settle_releases",
    "staged_line_stream",
    "start_daily_line_counts",
    "start_ingest",
    "start_latest_state",
]
