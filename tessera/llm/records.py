"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

Documents are dealt by ranges of their id and each task writes one file, so the
files in order hold the documents in ascending id.  A record is framed as

    length        unsigned 64-bit     bytes of the body
    check         unsigned 32-bit     masked CRC-32 of the eight length bytes
    body          has-id flag, signed 64-bit document id, width of an id, ids
    check         unsigned 32-bit     masked CRC-32 of the body

all little-endian.  Ids take two bytes where the vocabulary allows, else four.
A file is written under a temporary name and then renamed, so a repeated or
speculative task leaves one whole file.
"""

from __future__ import annotations

import functools
import itertools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tessera.llm.chunks import ChunkEncoder
from tessera.llm.textbytes import map_batches, slices

_LENGTH, _HEAD, _CHECK = "<QI", "<?qB", "<I"
_LENGTH_SIZE, _HEAD_SIZE, _CHECK_SIZE = map(struct.calcsize, (_LENGTH, _HEAD, _CHECK))
_INDEX = "part int, doc_id long, offset long, n_bytes long, n_tokens long"
_RECORDS = "part int, doc_id long, first_token long, ids binary"


def masked_crc(data: bytes) -> int:
    """CRC-32 turned by 15 bits plus a constant, so that a checksum of data holding checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    length = len(body).to_bytes(8, "little")
    return length + struct.pack(_CHECK, masked_crc(length)) + body + struct.pack(_CHECK, masked_crc(body))


def frames(stream) -> Iterator[bytes]:
    """The bodies of a file's records; raises ``ValueError`` at a damaged or cut record."""
    while head := stream.read(_LENGTH_SIZE):
        if len(head) < _LENGTH_SIZE or masked_crc(head[:8]) != struct.unpack(_LENGTH, head)[1]:
            raise ValueError("damaged record length")
        n = struct.unpack(_LENGTH, head)[0]
        body, check = stream.read(n), stream.read(_CHECK_SIZE)
        if len(body) < n or len(check) < _CHECK_SIZE or masked_crc(body) != struct.unpack(_CHECK, check)[0]:
            raise ValueError("damaged record")
        yield body


def _splits_at_marks(tokenizer: Tokenizer) -> bool:
    """Whether no token can hold a letter or digit and a mark after it: the byte-level pattern parts them."""
    splitter = tokenizer.pre_tokenizer
    whole = any(not token.special for token in tokenizer.get_added_tokens_decoder().values())
    return isinstance(splitter, ByteLevel) and splitter.use_regex and not whole


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    dtype = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def encode_new(chunks: list[bytes]) -> list[bytes]:
        found = [x.ids for x in tokenizer.encode_batch_fast([c.decode() for c in chunks], add_special_tokens=False)]
        ends = np.cumsum([0, *map(len, found)]) * np.dtype(dtype).itemsize
        ids = np.fromiter(itertools.chain.from_iterable(found), dtype).tobytes()
        return [ids[a:b] for a, b in itertools.pairwise(ends.tolist())]

    return ChunkEncoder(encode_new, dtype, limit=700_000, at_marks=_splits_at_marks(tokenizer))


def _file(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    store, path = fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
    return store, f"{path}/{name}"


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, text: str = "text") -> DataFrame:
    """Encode ``docs`` (``doc_id`` and text) into record files under ``folder``; return the offset index.

    Every row becomes a record: its ids and then ``end_id``.  A null or empty
    text is only ``end_id``.  Rows without an id come first, and rows that
    repeat one stay side by side.  Special tokens' names in texts are ordinary
    text.  The index has each record's file, offset and length; it is stored as
    Parquet under ``folder/index``.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer.value), TaskContext.get().partitionId()
        store, path = _file(folder, f"part-{part:06d}.rec")
        store.create_dir(os.path.dirname(path), recursive=True)
        partial, offset = f"{path}.{uuid.uuid4().hex}", 0
        end = np.array([end_id], encoder.dtype).tobytes()
        with store.open_output_stream(partial) as out:
            for batch in slices(batches, text):
                ids, bounds = encoder.encode(batch.column(text))
                doc_ids, rows, buffer = batch.column("doc_id").to_pylist(), [], []
                raw, width = memoryview(ids.tobytes()), encoder.dtype.itemsize
                for doc_id, a, b in zip(doc_ids, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    head = struct.pack(_HEAD, doc_id is not None, doc_id or 0, width)
                    record = frame(b"".join((head, raw[a * width : b * width], end)))
                    buffer.append(record)
                    rows.append((part, doc_id, offset, len(record), b - a + 1))
                    offset += len(record)
                out.write(b"".join(buffer))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.int64()] * 4), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "offset", "n_bytes", "n_tokens"])
        store.move(partial, path)

    ordered = docs.select("doc_id", text).repartitionByRange("doc_id").sortWithinPartitions("doc_id", text)
    map_batches(ordered, run, _INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """All records of the files in ``index``: ``part, doc_id, first_token, ids``.

    ``ids`` are little-endian unsigned 32-bit integers whatever the files hold,
    and ``first_token`` counts the ids before the record in its file.  Files are
    read whole, one task each, and every checksum is verified.
    """
    parts = sorted(r.part for r in index.select("part").distinct().collect())  # one row per file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (parts[i] for batch in batches for i in batch.column("id").to_pylist()):
            store, path = _file(folder, f"part-{part:06d}.rec")
            first, rows, held = 0, [], 0
            with store.open_input_stream(path, buffer_size=1 << 20) as stream:
                for body in frames(stream):
                    has_id, doc_id, width = struct.unpack_from(_HEAD, body)
                    ids = np.frombuffer(body, f"<u{width}", offset=_HEAD_SIZE).astype("<u4").tobytes()
                    rows.append((part, doc_id if has_id else None, first, ids))
                    first, held = first + len(ids) // 4, held + len(ids)
                    if held > 4_000_000:
                        yield _records(rows)
                        rows, held = [], 0
            yield _records(rows)

    return map_batches(spark.range(0, len(parts), 1, max(len(parts), 1)), run, _RECORDS)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    types = {"part": pa.int32(), "doc_id": pa.int64(), "first_token": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], names=list(types))


def read_one(folder: str, part: int, offset: int, n_bytes: int) -> tuple[int | None, np.ndarray]:
    """One document's id and token ids by its index row, without reading the rest of the file."""
    store, path = _file(folder, f"part-{part:06d}.rec")
    with store.open_input_file(path) as file:
        body = next(frames(pa.BufferReader(file.read_at(n_bytes, offset))))
    has_id, doc_id, width = struct.unpack_from(_HEAD, body)
    return doc_id if has_id else None, np.frombuffer(body, f"<u{width}", offset=_HEAD_SIZE)


def with_start(found: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``start``: how many ids stand before the record in all files taken in order."""
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before, rows = 0, []
    for part, n in totals:
        rows.append((part, before))
        before += n
    starts = F.broadcast(found.sparkSession.createDataFrame(rows, "part int, _before long"))  # one row per file
    return found.join(starts, "part").withColumn("start", F.col("_before") + F.col("first_token")).drop("_before")
