"""Removing passages that stand more than once, by prefix-partitioned suffix trees.

A suffix is the text from one word on.  Suffixes that begin alike lie side by side
in sorted order, and where neighbours share a whole window of words, the suffix tree
has an internal node that deep: all suffixes below it begin with a repeated passage.
The tree is built in parts.  Spark cuts the sorted order into ranges of similar size,
so each part holds the suffixes under some prefixes, longer ones where many suffixes
begin alike, and a task walks its part in order.  A passage with more copies than fit
one part is cut too, which is why each part also reports its outermost suffixes.

Most suffixes need not be sorted.  Each window is known by its least run of
``GRAM_WORDS`` words, in the order of their hashes.  Equal windows have the same
least run, so a window whose run stands nowhere else in the corpus is unique.

Texts are known by a digest, and copies of a whole text take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.textbytes import map_batches, mix, packed, slices, span_hashes, words
from tessera.plans.workspace import materialize

WINDOW_WORDS = 35
GRAM_WORDS = 10
COMMON_RUNS = 1000
_PLACE_BITS = np.uint64(31)
_FACTORS = np.random.default_rng(35).integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring words, from the words' own."""
    total = np.full(max(0, len(hashes) - n + 1), n, np.uint64)
    for k in range(n):
        total += hashes[k : k + len(total)] * _FACTORS[k]
    return mix(total)


def least_runs(runs: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbouring runs, the place of the least; the first of equal ones."""
    # A run's place stands in the low bits of its hash, so that minima carry it along.
    low = (runs >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(runs), dtype=np.uint64)
    done = 1
    while done < width and len(low):
        step = min(done, width - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    return (low & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def _window_runs(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """``digest, run, start, stop``: the windows from ``start`` to before ``stop`` have that least run."""
    data, bounds = packed(batch.column("text"))
    starts, ends, first = words(data, bounds)
    document = np.repeat(np.arange(batch.num_rows), np.diff(first))
    at = np.flatnonzero(document[: max(0, len(starts) - window + 1)] == document[window - 1 :])
    short = min(GRAM_WORDS, window)
    runs = run_hashes(span_hashes(data, starts, ends), short)
    least = least_runs(runs, window - short + 1)[at] if len(at) else at
    new = np.flatnonzero((np.diff(least, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    last = np.append(new[1:], len(at))[: len(new)] - 1
    row = document[at[new]]
    columns = [batch.column("digest").take(pa.array(row, pa.int64())), pa.array(runs[least[new]].view(np.int64))]
    columns += [pa.array((at[i] - first[row] + more).astype(np.int32)) for i, more in ((new, 0), (last, 1))]
    return pa.RecordBatch.from_arrays(columns, names=["digest", "run", "start", "stop"])


def _suffixes(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """``number, at, prefix, rest``: hashes of the first words and of the rest of each window in ``parts``."""
    data, bounds = packed(batch.column("text"))
    starts, ends, first = words(data, bounds)
    hashes, short = span_hashes(data, starts, ends), min(GRAM_WORDS, window)
    parts, row = batch.column("parts").flatten(), pc.list_parent_indices(batch.column("parts")).to_numpy()
    start, stop = (parts.field(name).to_numpy().astype(np.int64) for name in ("start", "stop"))
    sizes = stop - start
    row = np.repeat(row, sizes)
    at = np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)
    place = first[row] + at
    columns = [batch.column("number").take(pa.array(row)), pa.array(at.astype(np.int32))]
    columns.append(pa.array(run_hashes(hashes, short)[place].view(np.int64)))
    columns.append(pa.array(run_hashes(hashes, window - short)[place + short].view(np.int64)))
    return pa.RecordBatch.from_arrays(columns, names=["number", "at", "prefix", "rest"])


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a part's sorted suffixes, those below a node as deep as the window, and the outermost two.

    The last suffix seen is held back until the next one shows whether they are alike.
    """
    held, held_repeated, outermost = None, False, True

    def chosen(table: pa.Table, rows: np.ndarray, repeated: np.ndarray, outer: np.ndarray) -> pa.RecordBatch:
        columns = [table[name].combine_chunks().take(pa.array(rows)) for name in ("number", "at", "prefix", "rest")]
        columns += [pa.array(repeated[rows]), pa.array(outer[rows])]
        return pa.RecordBatch.from_arrays(columns, names=["number", "at", "prefix", "rest", "repeated", "outer"])

    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            prefix, rest = table["prefix"].to_numpy(), table["rest"].to_numpy()
            alike = (prefix[1:] == prefix[:-1]) & (rest[1:] == rest[:-1])
            repeated = np.append(alike, False) | np.append(held_repeated, alike)
            outer = np.arange(len(repeated)) < outermost
            yield chosen(table, np.flatnonzero((repeated | outer)[:-1]), repeated, outer)
            held, held_repeated, outermost = table.slice(len(alike)), repeated[-1], outermost and not len(alike)
    if held is not None:
        yield chosen(held, np.array([0]), np.array([held_repeated]), np.array([True]))


def _without_repeats(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Texts without the words of their repeated windows; all windows are where ``copied``."""
    data, bounds = packed(batch.column("text"))
    starts, ends, first = words(data, bounds)
    raw, rows = data.tobytes(), []
    for row, (at, copied) in enumerate(zip(batch.column("at"), batch.column("copied").to_pylist(), strict=True)):
        own = slice(first[row], first[row + 1])
        n = int(first[row + 1] - first[row])
        change = np.zeros(n + 1, np.int64)
        if copied and n >= window:
            change[0] = 1
        elif at.is_valid:
            places = at.values.to_numpy()
            change[places] += 1
            change[places + window] -= 1
        kept = np.cumsum(change[:-1]) == 0
        spans = zip(starts[own][kept].tolist(), ends[own][kept].tolist(), strict=True)
        rows.append((n, n - int(kept.sum()), b" ".join(raw[a:b] for a, b in spans)))
    columns = [batch.column("doc_id"), *(pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1))]
    columns.append(pa.array([r[2] for r in rows], pa.binary()).cast(pa.string()))
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])


def _over_texts(df: DataFrame, work, window: int, schema: str) -> DataFrame:
    return map_batches(df, lambda batches: (work(batch, window) for batch in slices(batches, "text")), schema)


def repeated_windows(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``digest, at``: the first words of all windows that stand again in another text or place.

    ``texts`` holds ``doc_id, text`` and the text's ``digest``.
    """
    runs = materialize(_over_texts(texts.select("digest", "text"), _window_runs, window, "digest binary, run long, start int, stop int"), "repeats")
    place = F.xxhash64("digest", "start")
    shared = runs.groupBy("run").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count("*").alias("n"))
    shared = materialize(shared.where("low != high").select("run", "n"), "repeats")
    # At most COMMON_RUNS runs can hold that part of all rows each, so these are broadcast and their rows stay spread.
    common = F.broadcast(shared.where(F.col("n") * COMMON_RUNS > runs.count()))
    others = runs.join(common, "run", "left_anti").join(shared, "run", "left_semi")
    parts = runs.join(common, "run", "left_semi").union(others).groupBy("digest").agg(F.collect_set(F.struct("start", "stop")).alias("parts"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    numbered = materialize(parts.join(first, "digest").withColumn("number", F.monotonically_increasing_id()), "repeats")
    # Joined by both columns, so that the copies of one text are dealt to many tasks.
    same = texts["digest"].eqNullSafe(numbered["digest"]) & texts["doc_id"].eqNullSafe(numbered["doc_id"])
    open_texts = texts.join(numbered, same).select("number", "text", "parts")
    suffixes = _over_texts(open_texts, _suffixes, window, "number long, at int, prefix long, rest long")
    order = ["prefix", "rest", "number", "at"]
    walked = map_batches(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order),
        _deep_nodes,
        "number long, at int, prefix long, rest long, repeated boolean, outer boolean",
    )
    walked = materialize(walked, "repeats")
    # Two rows a part: a passage whose copies are cut across parts shows in its outermost suffixes.
    outer = walked.where("outer").withColumn("n", F.count("*").over(Window.partitionBy("prefix", "rest"))).where("n > 1")
    found = walked.where("repeated").select("number", "at").union(outer.select("number", "at"))
    return found.groupBy("number").agg(F.collect_set("at").alias("at")).join(numbered, "number").select("digest", "at")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for each row of ``docs`` (``doc_id``, ``text``).

    Words are divided by ASCII white space.  Each word goes that lies in a window of
    ``window`` words, 1,024 at most, whose sequence also starts anywhere else, in the
    same row or another; every copy goes, the first one too.  The words left are joined
    by single spaces.  A null text is an empty one.  Rows that share an id, or have
    none, are texts of their own.  Other columns are ignored.
    """
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest)
    found = materialize(repeated_windows(texts, window), "repeats")
    copied = texts.groupBy("digest").agg((F.count("*") > 1).alias("copied")).where("copied")
    marks = copied.join(found, "digest", "full")
    own = texts.select(F.col("doc_id").alias("own_id"), F.col("digest").alias("own_digest")).distinct()
    marks = materialize(own.join(marks, F.col("own_digest") == F.col("digest")).drop("digest"), "repeats")
    same = texts["digest"].eqNullSafe(marks["own_digest"]) & texts["doc_id"].eqNullSafe(marks["own_id"])
    joined = texts.join(marks, same, "left").select("doc_id", "text", "at", F.coalesce("copied", F.lit(False)).alias("copied"))
    joined = joined.withColumn("doc_id", F.col("doc_id").cast("long"))
    return _over_texts(joined, _without_repeats, window, "doc_id long, n_words long, n_removed long, text string")
