"""ZIP archives as Spark jobs: list entries, stage members, stream member lines.

Spark cannot read inside a ZIP, so these steps run Python inside tasks
(``mapInArrow``), one archive or member per row, spread over the cluster.
Archives are given either as bytes (a ``content`` column, as stored in a
landing table) or as file paths on shared storage (a ``path`` column), read
through ``pyarrow.fs`` with random access so only the ZIP directory and the
wanted member are read.  Everything after a member's bytes leave the archive
(line splitting aside) is ordinary Spark: staged members are read back with
the splittable text reader and parsed by the JVM.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_by_key
from tessera.shipping import ship_by_value

ship_by_value(__name__)

ENTRY_SCHEMA = "archive string, fetched_at timestamp_ntz, member string, is_dir boolean, n_bytes bigint, error string"
UNPACK_SCHEMA = "archive string, member string, path string, n_bytes bigint, n_lines bigint, error string"
LINE_SCHEMA = "archive string, member string, chunk int, line_no bigint, line binary"

NOT_A_ZIP = "not a zip"
MISSING_ARCHIVE = "missing archive"
MISSING_MEMBER = "missing member"
COPY_BYTES = 1 << 20


def _open_source(content, path):
    """A seekable binary file for an archive given as bytes or as a path."""
    if content is not None:
        return io.BytesIO(content)
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _open_zip(content, path):
    """The ZipFile, or None when the data is not a ZIP archive."""
    try:
        return zipfile.ZipFile(_open_source(content, path))
    except (zipfile.BadZipFile, OSError, EOFError):
        return None


def _rows(batch: pa.RecordBatch) -> list[dict]:
    return batch.to_pylist()


def _archive_fields(row: dict):
    return row.get("content"), row.get("path")


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Give every archive (or member) row its own task where possible.

    The rows are few and each is heavy, so they are hashed over as many
    partitions as there are rows.
    """
    n = df.select(*keys).count()
    return df.repartition(max(1, n), *keys)


def list_members(archives: DataFrame) -> DataFrame:
    """Every entry of every archive, reading only ZIP directories.

    ``archives`` has ``archive``, ``fetched_at`` and either ``content`` or
    ``path``.  Member names are decoded as the entry says (UTF-8 flag, else
    code page 437).  Content that is not a ZIP gives one row with error
    ``'not a zip'``.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for batch in batches:
            for row in _rows(batch):
                zf = _open_zip(*_archive_fields(row))
                if zf is None:
                    out.append(dict(archive=row["archive"], fetched_at=row["fetched_at"], member=None,
                                    is_dir=None, n_bytes=None, error=NOT_A_ZIP))
                    continue
                with zf:
                    for info in zf.infolist():
                        out.append(dict(archive=row["archive"], fetched_at=row["fetched_at"],
                                        member=info.filename, is_dir=info.filename.endswith("/"),
                                        n_bytes=info.file_size, error=None))
        yield pa.RecordBatch.from_pylist(out, schema=_arrow_schema(ENTRY_SCHEMA))

    return spread(archives, ["archive", "fetched_at"]).mapInArrow(entries, ENTRY_SCHEMA)


def latest_archives(archives: DataFrame) -> DataFrame:
    """The latest download (greatest ``fetched_at``) of each archive.

    The choice is made on ``(archive, fetched_at)`` alone and joined back, so
    archive bytes never cross a shuffle.
    """
    latest = latest_by_key(archives.select("archive", "fetched_at"), ["archive"], ["fetched_at"])
    return archives.join(latest, ["archive", "fetched_at"], "left_semi")


def csv_members(entries: DataFrame, suffix: str = ".csv") -> DataFrame:
    """File entries whose name ends with ``suffix``, case-sensitive."""
    return entries.filter(
        F.col("error").isNull() & ~F.col("is_dir") & F.col("member").endswith(suffix)
    ).select("archive", "member")


def staged_name(archive: str, member: str) -> str:
    """A safe file name for a staged member, derived from archive and member.

    Member paths may hold ``../`` or blanks; the hash keeps staged files inside
    the staging folder whatever the path says.
    """
    digest = hashlib.sha256(f"{archive}\0{member}".encode()).hexdigest()[:40]
    return f"{digest}.csv"


def _write_member(zf: zipfile.ZipFile, member: str, target: str) -> tuple[int, int]:
    """Stream one member to ``target`` through a temporary name; bytes and lines."""
    from pyarrow import fs

    filesystem, final = fs.FileSystem.from_uri(target)
    temp = f"{final}.tmp-{uuid.uuid4().hex}"
    filesystem.create_dir(final.rsplit("/", 1)[0], recursive=True)
    n_bytes = n_newlines = 0
    last = b""
    with zf.open(member) as src, filesystem.open_output_stream(temp) as dst:
        while True:
            block = src.read(COPY_BYTES)
            if not block:
                break
            dst.write(block)
            n_bytes += len(block)
            n_newlines += block.count(b"\n")
            last = block[-1:]
    filesystem.move(temp, final)
    n_lines = n_newlines + (1 if n_bytes and last != b"\n" else 0)
    return n_bytes, n_lines


def unpack_members(wanted: DataFrame, archives: DataFrame, staging_dir: str) -> DataFrame:
    """Extract each wanted ``(archive, member)`` from the archive's latest download.

    One task per member where possible; each member streams to
    ``staging_dir/<hash>.csv`` under a temporary name and is renamed when
    complete, so a retried task never leaves a partial file.  Rows report the
    staged path, size and line count, or an error: ``'missing archive'``,
    ``'not a zip'`` or ``'missing member'``.
    """
    staging_dir = staging_dir.rstrip("/")
    pairs = wanted.select("archive", "member").distinct()
    cols = [c for c in ("content", "path") if c in archives.columns]
    latest = latest_archives(archives).select("archive", *cols)
    joined = pairs.join(latest, "archive", "left").withColumn("_found", F.col(cols[0]).isNotNull())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for batch in batches:
            for row in _rows(batch):
                result = dict(archive=row["archive"], member=row["member"], path=None,
                              n_bytes=None, n_lines=None, error=None)
                if not row["_found"]:
                    result["error"] = MISSING_ARCHIVE
                else:
                    zf = _open_zip(*_archive_fields(row))
                    if zf is None:
                        result["error"] = NOT_A_ZIP
                    else:
                        with zf:
                            names = set(zf.namelist())
                            if row["member"] not in names:
                                result["error"] = MISSING_MEMBER
                            else:
                                target = f"{staging_dir}/{staged_name(row['archive'], row['member'])}"
                                n_bytes, n_lines = _write_member(zf, row["member"], target)
                                result.update(path=target, n_bytes=n_bytes, n_lines=n_lines)
                out.append(result)
        yield pa.RecordBatch.from_pylist(out, schema=_arrow_schema(UNPACK_SCHEMA))

    return spread(joined, ["archive", "member"]).mapInArrow(extract, UNPACK_SCHEMA)


def member_lines(wanted: DataFrame, archives: DataFrame, batch_lines: int = 50_000) -> DataFrame:
    """Lines of each wanted member, streamed straight out of its latest archive.

    Each member is decompressed as a stream and cut at newline bytes into
    Arrow batches of ``batch_lines`` lines: ``(archive, member, chunk=0,
    line_no, line)``, line 1 being the header.  Missing archives, non-ZIP
    content and missing members give no rows.
    """
    pairs = wanted.select("archive", "member").distinct()
    cols = [c for c in ("content", "path") if c in archives.columns]
    latest = latest_archives(archives).select("archive", *cols)
    joined = pairs.join(latest, "archive")
    schema = _arrow_schema(LINE_SCHEMA)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                zf = _open_zip(*_archive_fields(row))
                if zf is None:
                    continue
                with zf:
                    if row["member"] not in set(zf.namelist()):
                        continue
                    with zf.open(row["member"]) as src:
                        yield from _line_batches(src, row["archive"], row["member"], schema, batch_lines)

    return spread(joined, ["archive", "member"]).mapInArrow(lines, LINE_SCHEMA)


def _line_batches(src, archive, member, schema, batch_lines):
    """Cut a byte stream at ``\\n`` into line batches; a final unterminated line counts."""
    line_no = 0
    pending = b""
    buffer: list[bytes] = []

    def flush():
        nonlocal buffer
        start = line_no - len(buffer) + 1
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array([archive] * len(buffer), pa.string()),
                pa.array([member] * len(buffer), pa.string()),
                pa.array([0] * len(buffer), pa.int32()),
                pa.array(range(start, start + len(buffer)), pa.int64()),
                pa.array(buffer, pa.binary()),
            ],
            schema=schema,
        )
        buffer = []
        return batch

    while True:
        block = src.read(COPY_BYTES)
        if not block:
            break
        parts = (pending + block).split(b"\n")
        pending = parts.pop()
        for part in parts:
            line_no += 1
            buffer.append(part)
            if len(buffer) >= batch_lines:
                yield flush()
    if pending:
        line_no += 1
        buffer.append(pending)
    if buffer:
        yield flush()


def read_staged_lines(staged: DataFrame) -> DataFrame:
    """Lines of staged member files, read in parallel splits with exact line numbers.

    ``staged`` has ``archive``, ``member`` and ``path`` (one file per member).
    The text reader splits large files across tasks and keeps each line's raw
    bytes (lines end at ``\\n`` only; a trailing CR stays for the parser).
    Line numbers come from per-split line counts: a small aggregation and a
    running sum per file, joined back by split.
    """
    from tessera.plans.workspace import materialize
    from pyspark.sql import Window

    spark = staged.sparkSession
    files = materialize(staged.filter(F.col("path").isNotNull()).select("archive", "member", "path"), "sides")
    paths = [r["path"] for r in files.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], LINE_SCHEMA)
    raw = (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("value").cast("binary").alias("line"),
            F.input_file_name().alias("_file"),
            F.input_file_block_start().alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    splits = raw.groupBy("_file", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(materialize(offsets, "sides"), ["_file", "_split"]).withColumn(
        "line_no", F.col("_offset") + F.col("_row") - F.col("_first") + 1
    )
    # input_file_name() gives a URI; staged paths may be plain paths.
    files = files.withColumn("_file_key", _path_key(F.col("path")))
    numbered = numbered.withColumn("_file_key", _path_key(F.col("_file")))
    return numbered.join(files, "_file_key").select(
        "archive", "member", F.lit(0).cast("int").alias("chunk"), "line_no", "line"
    )


def _path_key(path):
    """A comparable form of a local path or ``file:`` URI."""
    return F.regexp_replace(F.regexp_replace(path, "^file:", ""), "^/+", "/")


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {
        "string": pa.string(),
        "timestamp_ntz": pa.timestamp("us"),
        "boolean": pa.bool_(),
        "bigint": pa.int64(),
        "int": pa.int32(),
        "binary": pa.binary(),
    }
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(pa.field(name, kinds[kind]))
    return pa.schema(fields)
