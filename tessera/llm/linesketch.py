"""Sketches of lines for finding similar ones, computed with numpy for many lines at once.

Lines come as UTF-16, in which four characters are one 64-bit number, so a line's
shingles are read from its bytes without hashing them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tessera.llm.neardup import parity_sketch
from tessera.llm.textbytes import mix, packed, slices

SHINGLE_CHARS = 4
SKETCH = 36
BAND_STEP = 2
SLICE_BYTES = 1_000_000

_FACTORS = np.random.default_rng(13).integers(1, 2**63, 3, dtype=np.uint64) | np.uint64(1)
#: Keeps the first 0 to 4 characters of a shingle.
_FIRST = np.array([2 ** (16 * n) - 1 for n in range(SHINGLE_CHARS + 1)], np.uint64)
_LOW, _HALF = np.uint64(2**32 - 1), np.uint64(32)


def read_fours(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(fours, bounds)``: the four characters from each place on as a number, and where each line begins and ends."""
    data, bounds = packed(lines)
    padded = np.concatenate([data, np.zeros(4 * SHINGLE_CHARS, np.uint8)])
    return np.ndarray(len(data) // 2 + SHINGLE_CHARS, "<u8", padded, strides=(2,)).astype(np.uint64), bounds // 2


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


def least_hashes(lines: pa.Array) -> np.ndarray:
    """The ``SKETCH`` least hashes of each line's shingles of eight characters, sorted, with the line's number in the upper half.

    A shorter line is one shingle.  Only hashes below a bound are sorted.  Where a
    line repeats itself, too few may lie there, and all are sorted.
    """
    fours, bounds = read_fours(lines)
    sizes = np.diff(bounds)
    counts = np.maximum(sizes - (2 * SHINGLE_CHARS - 1), 1)
    first = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(bounds[:-1] - first, counts)
    left, right = fours[at], fours[at + SHINGLE_CHARS]
    short = np.flatnonzero(sizes < 2 * SHINGLE_CHARS)
    left[first[short]] &= _FIRST[np.minimum(sizes[short], SHINGLE_CHARS)]
    right[first[short]] &= _FIRST[np.maximum(sizes[short] - SHINGLE_CHARS, 0)]
    hashes = mix(left * _FACTORS[0] + mix(right)) >> _HALF
    share = np.minimum(1, 2.0 * SKETCH / counts)
    marked = hashes | np.repeat(np.arange(len(sizes), dtype=np.uint64) << _HALF, counts)
    low = _distinct(marked[hashes <= np.repeat((share * (2**32 - 1)).astype(np.uint64), counts)])
    few = (share < 1) & (np.bincount((low >> _HALF).astype(np.int64), minlength=len(sizes)) < SKETCH)
    if few.any():
        low = _distinct(np.concatenate([low[~few[(low >> _HALF).astype(np.int64)]], marked[np.repeat(few, counts)]]))
    line = (low >> _HALF).astype(np.int64)
    return low[np.arange(len(low)) - np.searchsorted(line, np.arange(len(sizes)))[line] < SKETCH]


def band_keys(lines: pa.Array) -> pa.Array:
    """Each line's bands: three neighbouring least hashes that begin at one divisible by ``BAND_STEP``, hashed.

    Lines with few shingles have a band at every value.
    """
    low = least_hashes(lines)
    line, values = (low >> _HALF).astype(np.int64), low & _LOW
    sizes = np.bincount(line, minlength=len(lines))
    place = np.arange(len(low)) - (np.cumsum(sizes) - sizes)[line]
    keys = values * _FACTORS[0]
    for k in (1, 2):
        keys[:-k] += np.where(line[k:] == line[:-k], mix(values[k:] + np.uint64(k)) * _FACTORS[k], np.uint64(0))
    begins = (values % np.uint64(BAND_STEP) == 0) | (sizes[line] < SKETCH) | (place == 0)
    begins &= place <= np.maximum(sizes[line] - 3, 0)
    ends = np.cumsum(np.bincount(line[begins], minlength=len(lines)))
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(mix(keys[begins]).view(np.int64)))


def parity_sketches(lines: pa.Array) -> pa.Array:
    """Each line's number ``n`` of distinct shingles of four characters, and their parity ``bits``."""
    fours, bounds = read_fours(lines)
    sizes, bits = [], []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        own = fours[a : max(b - SHINGLE_CHARS + 1, a + 1)]
        own = np.unique(mix(own if b - a >= SHINGLE_CHARS else own & _FIRST[b - a]))
        sizes.append(len(own))
        bits.append(parity_sketch(own))
    flat = np.concatenate(bits) if bits else np.empty(0, np.int64)
    words = len(flat) // max(len(bits), 1)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bits) + 1, dtype=np.int32) * words), pa.array(flat))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), lists], names=["n", "bits"])


def add_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the bands of ``utf16`` in its place."""
    for batch in slices(batches, "utf16", SLICE_BYTES):
        yield batch.drop_columns("utf16").append_column("bands", band_keys(batch.column("utf16")))


def add_parity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the parity sketch of ``utf16`` in its place."""
    for batch in slices(batches, "utf16", SLICE_BYTES):
        yield batch.drop_columns("utf16").append_column("sketch", parity_sketches(batch.column("utf16")))
