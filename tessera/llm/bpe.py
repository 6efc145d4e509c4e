"""Byte-level BPE encoding and decoding with recursive DuckDB queries in each task.

Spark spreads the documents; a task holds an in-memory DuckDB database with the
vocabulary and the table of merges derived from it.  A recursive query starts
from one row per byte of each distinct word, joins neighbouring rows with the
merges, contracts each word's leftmost pair of lowest rank, and goes on until
no pair is left.  Decoding joins ids with the vocabulary and puts the pieces
together with an ordered aggregate.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.chunks import ChunkEncoder
from tessera.llm.textbytes import map_batches, slices

# The pattern that splits text into words before any merge, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words of more bytes contract all pairs of the lowest rank at once, which gives the same tokens in fewer steps.
LONG_WORD = 100
WORDS_PER_QUERY = 20_000

MERGES_SQL = """
create table merges as
with cuts as (select id, hex, unnest(range(2, length(hex), 2)) as cut from vocabulary)
select a.id as l, b.id as r, cuts.id as merged
from cuts join vocabulary a on a.hex = cuts.hex[:cut] join vocabulary b on b.hex = cuts.hex[cut + 1:]
"""

MERGE_SQL = """
with recursive parts(word, pos, id, step) as (
  select word, pos, id, 0 from word_bytes
  union all (
    with pairs as (
      select word, pos, id, step, lead(id) over w as next_id, lag(pos) over w as before
      from parts window w as (partition by word order by pos)),
    best as (
      select word, min(merged::bigint << 32 | pos) as pair
      from pairs join merges on l = id and r = next_id group by word)
    select word, pos, case when pos = pair & 4294967295 then pair >> 32 else id end::int, step + 1
    from pairs join best using (word)
    where before is distinct from pair & 4294967295))
select word, id from parts join (select word, max(step) as step from parts group by word) using (word, step)
order by word, pos
"""

MERGE_LONG_SQL = """
with recursive parts(word, pos, id) using key (word, pos) as (
  select word, pos, id from word_bytes
  union all (
    with pairs as (
      select word, pos, id, row_number() over w as n, lead(id) over w as next_id
      from parts where id is not null window w as (partition by word order by pos)),
    ranked as (
      select pairs.*, merged, merged = min(merged) over (partition by word) as lowest
      from pairs left join merges on l = id and r = next_id),
    runs as (
      select *, n - coalesce(max(case when lowest is not true then n end) over (partition by word order by pos), 0) as nth
      from ranked),
    chosen as (
      select *, lag(nth % 2 = 1) over (partition by word order by pos) as joined,
             bool_or(nth > 0) over (partition by word) as goes_on
      from runs)
    select word, pos, case when nth % 2 = 1 then merged when joined then null else id end
    from chosen where goes_on))
select word, id from parts where id is not null order by word, pos
"""

DECODE_SQL = """
select doc, string_agg(hex, '' order by pos) as hex from tokens join vocabulary using (id) group by doc order by doc
"""


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file: base64 and rank on each line."""
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(piece): int(rank) for piece, rank in pairs}


class Codec:
    """One task's database: encodes texts to ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        listed = pa.table({"id": pa.array(ranks.values(), pa.int32()), "hex": [piece.hex() for piece in ranks]})
        self.db.register("listed", listed)
        self.db.execute("create table vocabulary as select * from listed")
        self.db.execute(MERGES_SQL)
        self.words = ChunkEncoder(self._merge_all, "<u4", limit=600_000)
        self.chunks = ChunkEncoder(self._encode_chunks, "<u4", limit=200_000)

    def _merge(self, words: list[bytes], sql: str) -> list[bytes]:
        """The ids of each distinct non-empty word."""
        sizes = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        first = np.cumsum(sizes) - sizes
        self.db.register(
            "word_bytes",
            pa.table(
                {
                    "word": word,
                    "pos": np.arange(len(word)) - first[word],
                    "id": self.byte_ids[np.frombuffer(b"".join(words), np.uint8)],
                }
            ),
        )
        out = self.db.sql(sql).fetchnumpy()
        ids = np.asarray(out["id"]).astype("<u4")
        cuts = np.searchsorted(np.asarray(out["word"]), np.arange(len(words) + 1))
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _merge_all(self, words: list[bytes]) -> list[bytes]:
        found: dict[bytes, bytes] = {}
        for sql, some in (
            (MERGE_SQL, [w for w in words if len(w) <= LONG_WORD]),
            (MERGE_LONG_SQL, [w for w in words if len(w) > LONG_WORD]),
        ):
            for i in range(0, len(some), WORDS_PER_QUERY):
                part = some[i : i + WORDS_PER_QUERY]
                found.update(zip(part, self._merge(part, sql), strict=True))
        return [found[w] for w in words]

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        split = [[w.encode() for w in self.split(c.decode())] for c in chunks]
        distinct = list({w for words in split for w in words})
        ids = dict(zip(distinct, self.words.lookup([hash(w) for w in distinct], distinct.__getitem__), strict=True))
        return [b"".join([ids[w] for w in words]) for words in split]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each text; text ``i`` has ids ``bounds[i]:bounds[i + 1]``."""
        out = [b""] * (len(bounds) - 1)
        doc = np.repeat(np.arange(len(out), dtype=np.int32), np.diff(bounds))
        self.db.register("tokens", pa.table({"doc": doc, "pos": np.arange(len(ids)), "id": ids.astype(np.int32)}))
        for i, text in self.db.sql(DECODE_SQL).fetchall():
            out[i] = bytes.fromhex(text)
        return out


@functools.lru_cache(maxsize=1)
def _codec(rank_file: bytes, pattern: str) -> Codec:
    """The worker's codec for a rank file's content, kept between tasks."""
    return Codec(parse_ranks(rank_file), pattern)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    fields = [(f, c) for f, c in zip(batch.schema.names, batch.columns, strict=True) if f != name]
    return pa.RecordBatch.from_arrays([c for _, c in fields] + [values], names=[f for f, _ in fields] + [name])


def _with_binary(df: DataFrame, name: str):
    return df.drop(name).withColumn(name, F.lit(None).cast("binary")).schema


def _encode_batch(codec: Codec, batch: pa.RecordBatch, text: str) -> pa.RecordBatch:
    ids, bounds = codec.chunks.encode(batch.column(text))
    offsets = pa.py_buffer((bounds * 4).astype(np.int32).tobytes())
    values = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, offsets, pa.py_buffer(ids.tobytes())])
    return _with_column(batch, "ids", values)


def _decode_batch(codec: Codec, batch: pa.RecordBatch) -> pa.RecordBatch:
    data = batch.column("ids").fill_null(b"").to_pylist()
    bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in data])))
    return _with_column(batch, "decoded", pa.array(codec.decode(np.frombuffer(b"".join(data), "<u4"), bounds), pa.binary()))


def _over_batches(df: DataFrame, rank_file: str, pattern: str, column: str, work, schema: StructType) -> DataFrame:
    """``work(codec, batch)`` over the rows; the rank file is read once, on Spark's driver."""
    ranks = df.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value, pattern)
        yield from (work(codec, batch) for batch in slices(batches, column))

    return map_batches(df, run, schema)


def encode(docs: DataFrame, rank_file: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    Special tokens' names in a text are ordinary text.  A null or empty text has
    no ids.  One output row per input row; a column already named ``ids`` is
    replaced.
    """
    work = lambda codec, batch: _encode_batch(codec, batch, text)
    return _over_batches(docs, rank_file, pattern, text, work, _with_binary(docs, "ids"))


def decode(encoded: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``: the bytes that the row's ``ids`` stand for; null ids give no bytes."""
    return _over_batches(encoded, rank_file, pattern, "ids", _decode_batch, _with_binary(encoded, "decoded"))


def round_trip(docs: DataFrame, rank_file: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids`` and the ``decoded`` bytes that they stand for.

    Both steps share a task's one database, where ``decode`` after ``encode`` would
    hold two.
    """
    work = lambda codec, batch: _decode_batch(codec, _encode_batch(codec, batch, text))
    both = docs.drop("ids", "decoded").withColumns({name: F.lit(None).cast("binary") for name in ("ids", "decoded")})
    return _over_batches(docs, rank_file, pattern, text, work, both.schema)


def default_rank_file() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
