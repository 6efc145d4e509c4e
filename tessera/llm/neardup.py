"""Near-duplicate documents by an inverted join over MinHash coordinates.

A document's set is its distinct five-word shingles.  Documents with equal sets
collapse into one.  Every other set gets a signature of minima, one per hash
function, and is posted under each coordinate and its value.  Two sets with a
similarity of the threshold agree in at least ``MATCHES`` of the ``COORDINATES``
but for a chance of about one in a billion, so a document may skip its
``MATCHES - 1`` most frequent postings: a common passage then no longer brings
all its documents together, yet no similar pair is missed.  Candidates whose
parity sketches allow it and that agree in enough coordinates are confirmed on
their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.candidates import link_through_keys, may_be_similar
from tessera.llm.textbytes import map_batches, mix, packed, slices, span_hashes, words
from tessera.plans.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COORDINATES = 48
MATCHES = 16
SKETCH_WORDS = 8

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>, bits array<long>"
_SEEDS = np.random.default_rng(7).integers(1, 2**63, (2, COORDINATES), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; A-Z counts as a-z.

    A text of fewer words, but not none, has its whole sequence as one shingle.
    """
    data, bounds = packed(texts)
    starts, ends, first = words(data, bounds)
    hashes = span_hashes(data, starts, ends, fold_case=True)
    factors = _SEEDS[0][:size]
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        own = hashes[a:b]
        n = min(size, b - a)
        if n == 0:
            yield own
            continue
        sums = np.full(b - a - n + 1, n, np.uint64)
        for k in range(n):
            sums += own[k : b - a - n + 1 + k] * factors[k]
        yield np.unique(mix(sums))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that is not empty."""
    lows = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        values = shingles[i : i + 4096, None] * _SEEDS[0] + _SEEDS[1]
        np.minimum(lows, values.min(axis=0), out=lows)
    return (lows >> np.uint64(32)).astype(np.uint32).view(np.int32)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """``SKETCH_WORDS`` longs of bits, each set where an odd number of shingles falls on it."""
    size = 64 * SKETCH_WORDS
    odd = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sizes, keys, signatures, bits = [], [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            keys.append((np.bitwise_xor.reduce(mix(s ^ _SEEDS[1][0])), np.add.reduce(mix(s ^ _SEEDS[1][1]))) if len(s) else (0, 0))
            signatures.append(signature(s) if len(s) else None)
            bits.append(parity_sketch(s))
        both = np.array(keys, np.uint64).view(np.int64).reshape(-1, 2)
        columns = [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1])]
        columns += [pa.array(signatures, pa.list_(pa.int32())), pa.array(bits, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "bits"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"]
        )


def _postings(sets: DataFrame) -> DataFrame:
    """``(key, item, order, sketch)``: every set's coordinates that others share, without its most frequent ones.

    The order puts sets first whose coordinates are common, such as the original
    among its copies.
    """
    coordinates = sets.select(F.col("doc_id").alias("item"), F.posexplode("signature").alias("at", "value")).select(
        "item", (F.shiftleft(F.col("at").cast("long"), 32).bitwiseOR(F.col("value").cast("long").bitwiseAND(0xFFFFFFFF))).alias("key")
    )
    shared = coordinates.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    by_item = coordinates.join(shared, "key").groupBy("item").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("found"))
    rarest = F.slice("found", F.lit(1), F.greatest(F.size("found") - (MATCHES - 1), F.lit(0)))
    common = F.aggregate("found", F.lit(0).cast("long"), lambda total, x: total - x["n"])
    posted = by_item.select("item", common.alias("order"), F.explode(rarest).alias("p")).select("p.key", "item", "order")
    sketch = F.struct(F.col("n_shingles").alias("n"), "bits").alias("sketch")
    return posted.join(sets.select(F.col("doc_id").alias("item"), sketch), "item")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id reachable through similar documents, the
    row's own included, and ``kept`` marks the row with that id.  Rows with no
    word are linked with nothing.  Rows that share an id count as one document;
    a row without an id is kept and has no component.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = materialize(map_batches(docs, _sketches, _SKETCH), "neardup")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    equal = materialize(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")), "neardup")
    chosen = filled.join(equal.select("set_a", "set_b", F.col("first").alias("doc_id")), ["set_a", "set_b", "doc_id"], "left_semi")
    signatures = chosen.select("doc_id", "signature")

    def confirm(pairs: DataFrame) -> DataFrame:
        side = lambda df, name: df.select(F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in df.columns[1:]))
        agree = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
        enough = materialize(
            pairs.join(side(signatures, "a"), "a").join(side(signatures, "b"), "b").where(agree >= MATCHES).select("a", "b"),
            "pairs",
        )
        needed = enough.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        full = map_batches(docs.join(needed, "doc_id", "left_semi"), _full_sets, "doc_id long, shingles array<long>")
        full = materialize(full, "neardup")
        joined = enough.join(side(full, "a"), "a").join(side(full, "b"), "b")
        both = F.size(F.array_intersect("shingles_a", "shingles_b"))
        union = F.size("shingles_a") + F.size("shingles_b") - both
        return joined.where(100 * both >= SIMILARITY_PERCENT * union).select("a", "b").distinct()

    def likely(x: Column, y: Column) -> Column:
        sizes = 100 * F.least(x["n"], y["n"]) >= SIMILARITY_PERCENT * F.greatest(x["n"], y["n"])
        return sizes & may_be_similar(x, y, SKETCH_WORDS, SIMILARITY_PERCENT)

    linked = link_through_keys(_postings(chosen), likely, confirm)
    classes = equal.join(linked, equal["first"] == linked["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component_id")
    )
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    out = sketches.join(classes, ["set_a", "set_b"], "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), own))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
