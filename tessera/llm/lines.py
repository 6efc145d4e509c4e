"""Fuzzy line deduplication across documents by MinHash.

A line's set is its distinct shingles of four UTF-16 characters, so that one changed
character leaves lines of about 40 characters and more similar.  Short shingles are
common to most long lines, though, and would bring these all together.  So candidates
come from shingles of eight characters, of which similar lines still share many.  One
hash function gives the line's ``SKETCH`` smallest values, and each band is three
neighbouring ones that begin at a value divisible by ``BAND_STEP``, so that an inserted
value moves no other band.  Lines that share a band and whose parity sketches allow it
are compared on their full sets, and of every component of similar lines only the first
in the corpus stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tessera.llm.candidates import link_through_keys, may_be_similar
from tessera.llm.linesketch import SHINGLE_CHARS, add_bands, add_parity
from tessera.llm.neardup import SKETCH_WORDS
from tessera.llm.quality_rules import bind
from tessera.llm.textbytes import map_batches
from tessera.plans.workspace import materialize

SIMILARITY_PERCENT = 80


def shingles(line: Column) -> Column:
    """A hash of each of the line's shingles, in their order; a shorter line is one shingle.

    The line is read as UTF-16, where a shingle is found by its offset and not
    by counting characters.
    """
    width = F.lit(2 * SHINGLE_CHARS)
    last = lambda b: F.greatest(F.length(b) - (2 * SHINGLE_CHARS - 1), F.lit(1))
    cut = lambda b: F.transform(F.sequence(F.lit(1), last(b), F.lit(2)), lambda at: F.xxhash64(F.substring(b, at, width)))
    return bind(F.encode(line, "UTF-16BE"), cut)


def split_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line, line_id`` for every line that has more than white space."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("line_id", F.xxhash64("line"))


def probably_in(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """``lines`` whose ``line_id`` is in ``ids``, and a few others.

    The ids set bits in a bitmap of at most 512 kB, small enough for every task,
    so most other lines are dropped before any shuffle.
    """
    slot = F.pmod(F.col("line_id"), F.lit(1 << 22))
    bits = ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = lines.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_bucket")
    return joined.where(F.getbit(byte, (position % 8).cast("int")) == 1).drop("_bucket", "_bits")


def line_classes(docs: DataFrame) -> DataFrame:
    """``line_id, doc_id, line_no``: for every line that stands more than once, exactly or nearly, the one to keep.

    That is the first by document id and line number.  Different lines that
    share a 64-bit ``line_id`` are left out, so neither is ever removed.
    """
    first = F.min(F.struct("doc_id", "line_no")).alias("first")
    other = F.xxhash64(F.lit(1), F.col("line"))
    utf16 = F.encode("line", "UTF-16LE").alias("utf16")
    lines = split_lines(docs).select("line_id", "doc_id", "line_no", other.alias("check"), utf16)
    distinct = map_batches(lines, add_bands, StructType([*lines.schema.fields[:-1], StructField("bands", ArrayType(LongType()))]))
    distinct = distinct.groupBy("line_id").agg(
        first, F.count("*").alias("copies"), F.min("check").alias("low"), F.max("check").alias("high"), F.any_value("bands").alias("bands")
    )
    distinct = materialize(distinct.where("low = high").select("line_id", "first", "copies", "bands"), "lines")

    posted = distinct.select(F.explode("bands").alias("key"), F.col("line_id").alias("item"))
    in_key = Window.partitionBy("key").orderBy("item")
    beside = posted.select("*", F.lag("item").over(in_key).alias("before"), F.lead("item").over(in_key).alias("after"))
    posted = materialize(beside.where("before is not null or after is not null").select("key", "item"), "postings")
    at = distinct.join(posted.select(F.col("item").alias("line_id")).distinct(), "line_id", "left_semi")
    at = materialize(at.select("line_id", "first.*"), "lines")
    found = probably_in(split_lines(docs), at).join(at, ["line_id", "doc_id", "line_no"]).dropDuplicates(["line_id"])
    schema = "line_id long, line string, sketch struct<n: int, bits: array<long>>"
    compared = materialize(map_batches(found.select("line_id", "line", utf16), add_parity, schema), "lines")

    def confirm(pairs: DataFrame) -> DataFrame:
        side = lambda name: compared.select(F.col("line_id").alias(name), F.struct("line", "sketch.n").alias(f"of_{name}"))
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # comparing costs far more than its few bytes suggest
        joined = pairs.repartition(tasks, "a", "b").join(side("a"), "a").join(side("b"), "b")
        both = F.size(F.array_intersect(shingles(F.col("of_a.line")), shingles(F.col("of_b.line"))))
        enough = (100 + SIMILARITY_PERCENT) * both >= SIMILARITY_PERCENT * (F.col("of_a.n") + F.col("of_b.n"))
        return joined.where(enough).select("a", "b")

    postings = posted.join(compared.select(F.col("line_id").alias("item"), "sketch"), "item").select("key", "item", F.lit(0).alias("order"), "sketch")
    linked = link_through_keys(postings, lambda x, y: may_be_similar(x, y, SKETCH_WORDS, SIMILARITY_PERCENT), confirm)
    lines = distinct.join(linked, distinct["line_id"] == linked["node"], "left").where("copies > 1 or component is not null")
    lines = lines.select("line_id", "first", F.coalesce("component", "line_id").alias("component"))
    kept = lines.groupBy("component").agg(F.min("first").alias("kept"))
    return materialize(lines.join(kept, "component").select("line_id", "kept.*"), "lines")


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` and ``n_removed``.

    Lines without a word always stay.  Null texts stay null.  Ids should be
    unique: of rows that share one, each loses the lines that any of them
    should lose.  Rows without an id come first in the order and keep their
    lines.  ``n_chars``, where there is such a column, is counted anew.
    """
    keep = line_classes(docs).select("line_id", F.col("doc_id").alias("kept_doc"), F.col("line_no").alias("kept_line"))
    repeated = split_lines(docs).select("line_id", "doc_id", "line_no").join(keep, "line_id")
    extra = repeated.where(~(F.col("doc_id").eqNullSafe(F.col("kept_doc")) & (F.col("line_no") == F.col("kept_line"))))
    removed = extra.groupBy("doc_id").agg(F.collect_set("line_no").alias("_removed"))
    lines = F.split("text", "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_removed")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(
        F.array_join(bind(lines, lambda x: F.transform(rest, lambda i: F.get(x, i))), "\n")
    )
    out = docs.drop("n_lines", "n_removed").join(removed, "doc_id", "left").withColumns(
        {"text": text, "n_lines": F.greatest(F.size(lines), F.lit(0)), "n_removed": F.greatest(F.size("_removed"), F.lit(0))}
    )
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*(c for c in docs.columns if c not in ("n_lines", "n_removed")), "n_lines", "n_removed")
