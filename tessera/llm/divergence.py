"""How the word use of each source departs from its language and from other sources.

Terms are counted per language and source.  Each language's terms are then dealt
into blocks, in which a task compares all sources at once.  Two shares of a term,
``p`` and ``q``, differ by ``(p - q)**2 / (p + q)``, and all arithmetic is in whole
numbers.

The terms that mark a source most are found without sorting all of them.  A term
cannot be among the first ``k`` if ``k`` others have at least its count in the
source, at most its count in the language, and come earlier in the order of their
UTF-8 bytes.  Each block keeps the terms that fewer than ``k`` others dominate in
that way, its skyband, and only these are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.textbytes import fold_ascii, map_batches, packed, slices, words
from tessera.plans.workspace import materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10
BLOCK_CELLS = 500_000  # terms times sources that a task compares at once

# Letters are A-Z, a-z and everything beyond ASCII.
_NOT_LETTERS = np.ones(256, bool)
_NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = fold_ascii(np.arange(256, dtype=np.uint8))
_COUNTS = "lang string, source string, term string, n long, n_documents long"
_GAPS = "lang string, source string, part string, item string, value long"


def _count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The occurrences of each term in each language and source of a batch, and the documents that hold it."""
    data, bounds = packed(batch.column("text"))
    starts, ends, first = words(data, bounds, _NOT_LETTERS)
    letters = _LOWER[data[~_NOT_LETTERS[data]]]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)]
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
    n_terms = max(1, len(terms.dictionary))
    groups = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True))
    distinct = list(dict.fromkeys(groups))
    code = {group: i for i, group in enumerate(distinct)}
    group_of = np.array([code[group] for group in groups], np.int64)
    document = np.repeat(np.arange(len(groups)), np.diff(first))
    cells, counts = np.unique(document * n_terms + terms.indices.to_numpy(), return_counts=True)
    cells, which = np.unique(group_of[cells // n_terms] * n_terms + cells % n_terms, return_inverse=True)
    columns = [pa.array(column, pa.string()).take(pa.array(cells // n_terms)) for column in zip(*distinct)]
    columns.append(terms.dictionary.take(pa.array(cells % n_terms)).cast(pa.string()))
    columns.append(pa.array(np.bincount(which, counts, len(cells)).astype(np.int64)))
    columns.append(pa.array(np.bincount(which, minlength=len(cells)).astype(np.int64)))
    return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "n_documents"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from map(_count_batch, slices(batches, "text", 8_000_000))


def shares(counts: np.ndarray, totals: np.ndarray, n_terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 2) / (total + 2 * n_terms))``, by long division in base 1000.

    Exact for totals below 9 * 10**15, where the product itself would not fit.
    """
    whole, rest, quotient = totals + 2 * n_terms, counts + 2, 0
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        quotient = quotient * 1000 + digit
    return quotient + 1


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def skyband(up: np.ndarray, down: np.ndarray, k: int, step: int = 256) -> np.ndarray:
    """Positions that fewer than ``k`` earlier ones dominate, with at least their ``up`` and at most their ``down``."""
    order = np.lexsort((down, -up))
    kept = np.empty(0, np.int64)
    for at in range(0, len(order), step):
        # Whatever dominates a point stands before it in this order.
        points = order[at : at + step]
        rivals = np.concatenate((kept, points))
        dominated = (down[rivals] <= down[points, None]) & (up[rivals] >= up[points, None]) & (rivals < points[:, None])
        kept = np.concatenate((kept, points[dominated.sum(axis=1) < k]))
    return kept


def _compare_block(k: int):
    def run(counts: pa.Table, sources: pa.Table) -> pa.Table:
        """All sources of a language over one block of its terms."""
        names, totals = sources["source"].combine_chunks(), sources["total"].to_numpy()
        n_terms, lang_total = sources["n_terms"][0].as_py(), sources["lang_total"][0].as_py()
        terms = pc.unique(counts["term"])
        terms = terms.take(pc.sort_indices(terms))
        row = pc.index_in(counts["term"], terms).to_numpy()
        found, in_lang = np.zeros((len(terms), len(names)), np.int64), np.zeros(len(terms), np.int64)
        found[row, pc.index_in(counts["source"], names).to_numpy()] = counts["n"].to_numpy()
        in_lang[row] = counts["n_lang"].to_numpy()
        p, q = shares(found, totals, n_terms), shares(in_lang, np.int64(lang_total), n_terms)
        parts = []

        def add(part: str, source: int, items: pa.Array, values: np.ndarray) -> None:
            same = [pa.repeat(pa.scalar(x, pa.string()), len(items)) for x in (sources["lang"][0].as_py(), names[source].as_py(), part)]
            parts.append(pa.table([*same, items.cast(pa.string()), pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"]))

        for i in range(len(names)):
            add("pair", i, names[i + 1 :], gaps(p[:, i, None], p[:, i + 1 :]).sum(axis=0))
            marked = np.flatnonzero((found[:, i] > 0) & (p[:, i] > q))
            best = marked[skyband(found[marked, i], in_lang[marked], k)]
            add("term", i, terms.take(pa.array(best)), gaps(p[best, i], q[best]))
        return pa.concat_tables(parts)

    return run


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source that occurs in ``docs``.

    Part ``pair`` holds the distance from each other source of the language, summed
    over all terms that ``min_documents`` documents of the language have; it is 0
    where there are none.  Part ``term`` holds the ``top`` terms that the source
    uses more than its language does.  Ranks start at 1 with the highest value,
    items earlier in UTF-8 first among equals.  A null text, language or source
    counts as an empty one.  Every row is a document of its own, whatever its id.
    """
    filled = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    by_source = map_batches(filled, _count_terms, _COUNTS).groupBy("lang", "source", "term")
    by_source = materialize(by_source.agg(F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents")), "divergence")
    by_lang = by_source.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_documents").alias("n_documents"))
    kept = by_lang.where(F.col("n_documents") >= min_documents).drop("n_documents")
    counts = materialize(by_source.drop("n_documents").join(kept, ["lang", "term"]), "divergence")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    vocabularies = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("n_terms"))
    groups = filled.select("lang", "source").distinct()
    sources = groups.join(totals, ["lang", "source"], "left").join(vocabularies, "lang", "left").fillna(0)
    cells = F.col("n_terms") * F.count("*").over(Window.partitionBy("lang"))
    sources = materialize(sources.withColumn("blocks", F.ceil(cells / BLOCK_CELLS)), "divergence")
    blocks = sources.groupBy("lang").agg(F.max("blocks").alias("blocks"))
    dealt = counts.join(materialize(blocks, "divergence"), "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("blocks") - 1, F.lit(0))))
    repeated = sources.withColumn("block", every)
    compared = dealt.groupBy("lang", "block").cogroup(repeated.groupBy("lang", "block")).applyInArrow(_compare_block(top), _GAPS)
    found = materialize(compared, "divergence")

    half = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = half.select("lang", both.alias("pair"), "part", "value").select("lang", "pair.source", "part", "pair.item", "value")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    terms = found.where("part = 'term'").withColumn("rank", place).where(F.col("rank") <= top)
    return pairs.withColumn("rank", place).union(terms)
