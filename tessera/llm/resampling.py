"""Importance resampling of documents towards the text of a target collection.

A text is taken as its runs of one to three consecutive words.  An overlapping
regular-expression scan emits them, and the CRC-32 of each, modulo the number of
buckets, says which bucket it counts in.  Buckets that hold a larger share of the
target than of the documents have a positive gain.  A document's weight is the sum
of its features' gains, and documents are drawn without replacement by adding
Gumbel noise, taken from a hash of the document's id, to the weights.

The scan runs once: each document's buckets are stored as packed numbers, from
which the totals and the weights are then taken.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.textbytes import fold_ascii, map_batches, slices
from tessera.plans.workspace import materialize

BUCKETS = 10_000  # 65,536 at most: a bucket is stored in two bytes
MIN_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42

_LOWER = fold_ascii(np.arange(256, dtype=np.uint8)).tobytes()
_SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# From each word's first character: the word, and as many of the next two as there are.
_RUNS = regex.compile(rb"(?<![^ ])([^ ]++)( [^ ]++)?+( [^ ]++)?+")


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """How many words the text has, and the bucket of each run of one to three words."""
    plain = _SEPARATORS.sub(b" ", (text or "").encode().translate(_LOWER))
    crc32, found, n_words = zlib.crc32, [], 0
    for match in _RUNS.finditer(plain, overlapped=True):
        one, two, three = match.groups()
        n_words += 1
        crc = crc32(one)
        found.append(crc)
        if two:
            crc = crc32(two, crc)
            found.append(crc)
            if three:
                found.append(crc32(three, crc))
    return n_words, (np.array(found, np.uint32) % np.uint32(buckets)).astype(np.uint16)


def features(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_words, buckets`` for each row; the buckets are two-byte numbers, one per feature."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [feature_buckets(text.as_py(), buckets) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64())]
            columns.append(pa.array([ids.tobytes() for _, ids in found], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "buckets"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(docs, scan, "doc_id long, n_words long, buckets binary")


def bucket_totals(found: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many features of all rows fall in each bucket; a task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for ids in batch.column("buckets"):
                total += np.bincount(np.frombuffer(ids.as_buffer(), np.uint16), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    rows = map_batches(found.select("buckets"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    totals = dict(map(tuple, rows))
    return [totals.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """A thousand times the logarithm of target share over corpus share, each count raised by one."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return [
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
        for s, t in zip(corpus, target, strict=True)
    ]


def weights(found: DataFrame, gains: list[int]) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the sum of the gains of a document's features."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(gains, np.int64)
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), np.uint16) for x in batch.column("buckets")]
            columns = [batch.column("doc_id"), batch.column("n_words"), pa.array([len(x) for x in ids], pa.int64())]
            columns.append(pa.array([int(table[x].sum()) for x in ids], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return map_batches(found, weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Noise in thousandths, the same in every run for the same id and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def with_rank(scored: DataFrame, eligible: Column, order: list[Column], percent: int) -> DataFrame:
    """Add ``rank``, from 1, for the first ``percent`` of the eligible rows in ``order``; null for all others.

    Rows are sorted by ranges, one per task, and a row's rank is its place in its
    range plus the sizes of the ranges before, so no task sees all rows.
    """
    ranges = scored.withColumn("eligible", eligible).repartitionByRange(F.col("eligible").desc(), *order)
    ranges = ranges.sortWithinPartitions(F.col("eligible").desc(), *order).withColumn("place", F.monotonically_increasing_id())
    # The upper bits of these ids number the partition, the lower 33 bits the row in it.
    ranges = ranges.withColumns({"range": F.shiftright("place", 33), "place": F.col("place").bitwiseAND((1 << 33) - 1)})
    ranges = materialize(ranges, "ranks")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"), F.count_if("eligible").alias("n_eligible"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    drawn = F.floor(percent * F.sum("n_eligible").over(Window.partitionBy()) / 100)
    sizes = sizes.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), drawn.alias("drawn"))
    rank = F.col("before") + F.col("place") + 1
    ranked = ranges.join(materialize(sizes, "ranks"), "range")
    return ranked.select(*scored.columns, F.when(F.col("eligible") & (rank <= F.col("drawn")), rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs`` (``doc_id``, ``text``).

    ``target`` holds ``text`` alone or with other columns.  ``percent`` of the
    documents with ``min_words`` words or more are drawn: those with the highest
    scores, ranked from 1, smaller ids first among equals.  Others have no rank.
    A null text has no words and a weight of 0.  Rows that share an id share their
    noise but are weighed and ranked one by one; a row without an id is treated
    like one whose id is empty.  An empty target gives every document the gains of
    a target in which all buckets are equal.
    """
    found = materialize(features(docs), "features")
    wanted = features(target.select(F.lit(None).alias("doc_id"), "text"))
    gains = bucket_gains(bucket_totals(found), bucket_totals(wanted))
    scored = materialize(weights(found, gains), "features")
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    ranked = with_rank(scored, F.col("n_words") >= min_words, [F.col("score").desc(), F.col("doc_id").asc()], percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
