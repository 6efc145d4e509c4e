"""Tokenizing each distinct piece of text once per worker.

Byte-level tokenizers never join characters across the place where white space
begins, so a text may be cut there and its pieces tokenized on their own.  The
pieces of a batch are hashed, only new ones are tokenized, and ids are spread
back over the texts with numpy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tessera.llm.textbytes import SPACES, packed, span_hashes

_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_MARKS = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])


def chunk_starts(data: np.ndarray, bounds: np.ndarray, at_marks: bool = False) -> np.ndarray:
    """Where chunks begin: at each text and where ASCII white space follows another character.

    The last bytes of Unicode's other white space are recognised, as a run of
    mixed white space must stay whole.  ``at_marks`` also begins a chunk at an ASCII
    mark that follows an ASCII letter or digit.
    """
    spaces = SPACES[data]
    at = np.flatnonzero(spaces[1:] & ~spaces[:-1]) + 1
    begins = np.zeros(len(data) + 1, bool)
    begins[at] = True
    at = at[data[at - 1] >= 0x80]
    last, second, third = data[at - 1], data[at - 2], data[at - 3]
    wide = (second == 0xC2) & ((last == 0x85) | (last == 0xA0))
    wide |= (third == 0xE2) & (second == 0x80) & ((last <= 0x8A) | np.isin(last, (0xA8, 0xA9, 0xAF)))
    wide |= (third == 0xE2) & (second == 0x81) & (last == 0x9F)
    wide |= np.isin(third, (0xE1, 0xE3)) & np.isin(second, (0x9A, 0x80)) & (last == 0x80)
    begins[at[wide]] = False
    if at_marks:
        begins[1:-1] |= _ALNUM[data[:-1]] & _MARKS[data[1:]]
    begins[bounds[:-1]] = True
    return np.flatnonzero(begins[:-1])


class ChunkEncoder:
    """Encodes texts chunk by chunk; remembers up to ``limit`` chunks, then starts afresh.

    ``encode_new`` turns a list of distinct byte strings into each one's ids, as
    bytes of ``dtype``.  With ``at_marks``, for tokenizers that never join a letter or
    digit with a mark after it, a word is encoded once whatever marks follow it.
    """

    def __init__(
        self, encode_new: Callable[[list[bytes]], list[bytes]], dtype: str, limit: int = 400_000, at_marks: bool = False
    ):
        self.encode_new, self.dtype, self.limit, self.at_marks = encode_new, np.dtype(dtype), limit, at_marks
        self.known: dict[int, bytes] = {}

    def lookup(self, hashes: list[int], chunk: Callable[[int], bytes]) -> list[bytes]:
        """The ids of each distinct hash; ``chunk(i)`` gives the bytes of the ``i``-th where they are new."""
        found = [self.known.get(h) for h in hashes]
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self.encode_new([chunk(i) for i in new]) if new else (), strict=True):
            found[i] = ids
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
        self.known.update((hashes[i], found[i]) for i in new)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: the ids of all texts in a row, and where each text's begin and end."""
        data, bounds = packed(texts)
        if not len(data):
            return np.empty(0, self.dtype), np.zeros(len(bounds), np.int64)
        starts = chunk_starts(data, bounds, self.at_marks)
        ends = np.append(starts[1:], len(data))
        distinct, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        found = self.lookup(distinct.tolist(), lambda i: raw[starts[first[i]] : ends[first[i]]])
        pool = np.frombuffer(b"".join(found), self.dtype)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        counts = sizes[which]
        total = np.concatenate(([0], np.cumsum(counts)))
        source = np.repeat((np.cumsum(sizes) - sizes)[which] - total[:-1], counts)
        return pool[source + np.arange(total[-1])], total[np.searchsorted(starts, bounds)]
