"""Words of packed texts, found and hashed with numpy over their UTF-8 bytes.

A batch's texts stay in Arrow's one buffer; no Python string is made per word.
A word's hash is a polynomial over random 64-bit values of its bytes, taken
from prefix sums, so its cost does not depend on the number of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tessera.shipping import ship_package

# ASCII white space: the space and 0x09 to 0x0D.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS: dict[str, np.ndarray] = {}


def map_batches(
    df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``run`` over the Arrow batches of each partition, on executors that can import this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of ``column``, and a whole text at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def packed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, bounds)``: the bytes of all texts, UTF-8 where they are strings, and where each begins and ends; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return everything[bounds[0] : bounds[-1]], bounds - bounds[0]


def fold_ascii(table: np.ndarray) -> np.ndarray:
    """The byte table with A-Z standing for a-z."""
    table = table.copy()
    table[65:91] = table[97:123]
    return table


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, 1 << 21)
        for name, value in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 2**64))):
            factors = np.full(size, value, np.uint64)
            factors[0] = 1
            _POWERS[name] = np.multiply.accumulate(factors)
    return _POWERS["up"][:n], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each span; equal bytes give equal hashes."""
    up, down = _powers(len(data) + 1)
    values = fold_ascii(_BYTE_VALUES) if fold_case else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte spans of the words; text ``i`` has words ``first[i]:first[i + 1]``."""
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)
