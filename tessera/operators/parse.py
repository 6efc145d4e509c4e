"""Parsing staged school-file lines into typed rows.

Staged lines arrive as ``(archive, member, chunk, line_no, line)`` with the raw
bytes of each line; line 1 of every chunk is that chunk's header.  Parsing is
one Spark plan with no Python in it:

1. decode each line with its archive's charset (a broadcast join with the
   manifest, which has one row per release) and drop a trailing CR;
2. split the header of each chunk and compute, once per chunk, the position of
   every known column in it;
3. join data lines to their chunk's header positions (broadcast when the
   chunk count is small, a shuffled join otherwise), pick fields by position,
   so columns bind by header name whatever the layout, then map null markers
   and cast by column type.

Lines whose bytes are invalid in the charset, or whose field count differs
from their header's, are classified as bad and never reach the typed rows;
``quarantine_lines`` returns exactly those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.charsets import decode_bytes
from tessera.functions.delimited import split_fields, unquote
from tessera.functions.numbers import parse_by_prefix, parse_decimal_comma, parse_flag, parse_integer
from tessera.functions.text import normalize_nulls
from tessera.operators.releases import archive_charsets
from tessera.plans.workspace import materialize
from tessera.sources.layout import SCHOOL_FIELD_NAMES, layout

LINE_KEYS = ["archive", "member", "chunk", "line_no"]
CHUNK_KEYS = ["archive", "member", "chunk"]


def charsets_for(releases: DataFrame) -> DataFrame:
    """``(archive, charset)``, stored, so that Spark knows its size when it plans the join."""
    return materialize(archive_charsets(releases).select("archive", "charset"), "sides")


def decode_lines(lines: DataFrame, releases: DataFrame, charsets: DataFrame | None = None) -> DataFrame:
    """Attach each line's charset and its decoded text (null when undecodable)."""
    if charsets is None:
        charsets = charsets_for(releases)
    return lines.join(charsets, "archive", "left").withColumn(
        "text", F.regexp_replace(decode_bytes("line", "charset"), r"\r\z", "")
    )


def chunk_headers(decoded: DataFrame, columns=None) -> DataFrame:
    """One row per chunk: its header fields, their count, and ``positions`` of ``columns`` (null where absent)."""
    heads = (
        decoded.filter(F.col("line_no") == 1)
        .groupBy(*CHUNK_KEYS)
        .agg(F.any_value("text").alias("header_text"))
        .withColumn("header", F.transform(split_fields("header_text"), unquote))
    )
    # array_position gives 0 for a name that is not there, and get() null for the place before the first.
    positions = F.transform(
        F.array(*(F.lit(name) for name, _ in layout(columns))).cast("array<string>"),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    return heads.select(*CHUNK_KEYS, "header", F.size("header").alias("n_expected"), positions.alias("positions"))


def _typed(raw: Column, name: str, data_type: str) -> Column:
    value = normalize_nulls(unquote(raw))
    if name not in SCHOOL_FIELD_NAMES:
        return parse_by_prefix(value, data_type)
    if data_type in ("int", "bigint"):
        return parse_integer(value, data_type)
    if data_type == "double":
        return parse_decimal_comma(value)
    if data_type == "boolean":
        return parse_flag(value)
    return value


def classify_lines(
    lines: DataFrame,
    releases: DataFrame,
    columns=None,
    dedupe: bool = True,
    header_lines: DataFrame | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Data lines with their header binding and a ``reason`` (null when parseable).

    ``dedupe`` collapses replayed rows (equal archive, member, chunk, line_no).
    Callers that keep one row per school anyway can skip it and save a shuffle.
    ``header_lines`` supplies the chunks' header rows when they are not among
    ``lines`` (a stream batch whose headers arrived earlier).  ``carry`` names
    further columns of ``lines`` to keep.
    """
    base = lines.select(*LINE_KEYS, "line", *carry)
    charsets = charsets_for(releases)
    heads = base if header_lines is None else header_lines.select(*LINE_KEYS, "line")
    # Headers come from line 1 rows only; replayed headers collapse in the grouping.
    header_rows = decode_lines(heads.filter(F.col("line_no") == 1), releases, charsets)
    headers = materialize(chunk_headers(header_rows, columns), "sides")
    body = base.filter(F.col("line_no") != 1)
    if dedupe:
        body = body.dropDuplicates(LINE_KEYS)
    data = decode_lines(body, releases, charsets).withColumn("fields", split_fields("text"))
    joined = data.join(headers, CHUNK_KEYS, "left")
    n_fields = F.when(F.col("text").isNotNull(), F.size("fields"))
    reason = F.when(F.col("text").isNull(), F.lit("charset")).when(
        F.col("n_expected").isNull() | (F.col("n_fields") != F.col("n_expected")), F.lit("field count")
    )
    return joined.withColumn("n_fields", n_fields.cast("int")).withColumn("reason", reason)


def typed_columns(columns=None) -> list[Column]:
    """Field columns picked by header position, null-mapped and cast."""
    return [
        _typed(F.get("fields", F.get("positions", F.lit(i))), name, data_type).alias(name)
        for i, (name, data_type) in enumerate(layout(columns))
    ]


def parse_lines(
    lines: DataFrame,
    releases: DataFrame,
    columns=None,
    dedupe: bool = True,
    extra: tuple[str, ...] = (),
    header_lines: DataFrame | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Typed rows: ``archive, chunk, line_no`` plus every field column.

    ``extra`` keeps more of the intermediate columns (``member``, ``text``), and
    ``carry`` further columns of ``lines``.
    """
    classified = classify_lines(lines, releases, columns, dedupe, header_lines, carry)
    kept = classified.filter(F.col("reason").isNull())
    return kept.select("archive", "chunk", "line_no", *extra, *carry, *typed_columns(columns))


def quarantine_lines(
    lines: DataFrame, releases: DataFrame, dedupe: bool = True, header_lines: DataFrame | None = None
) -> DataFrame:
    """Lines that cannot be parsed, with their field counts and the reason."""
    classified = classify_lines(lines, releases, dedupe=dedupe, header_lines=header_lines)
    return classified.filter(F.col("reason").isNotNull()).select(
        "archive",
        "member",
        "chunk",
        "line_no",
        "n_fields",
        F.col("n_expected").cast("int").alias("n_expected"),
        F.col("text").alias("line_text"),
        "reason",
    )


def field_values(lines: DataFrame, releases: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every field of every parseable line as ``(archive, column_name, value)`` text.

    Values are unquoted but not null-mapped; one row per header column per line.
    """
    classified = classify_lines(lines, releases, dedupe=dedupe).filter(F.col("reason").isNull())
    pairs = F.arrays_zip(F.col("header").alias("column_name"), F.col("fields").alias("raw"))
    return classified.select("archive", F.inline(pairs)).select(
        "archive", "column_name", unquote("raw").alias("value")
    )


def header_names(lines: DataFrame, releases: DataFrame) -> list[str]:
    """Every column name that any chunk's header holds, in order of first position, then of name."""
    names = header_layouts(lines, releases).select(F.posexplode("header").alias("at", "name")).where("name != ''")
    first = names.groupBy("name").agg(F.min("at").alias("at")).orderBy("at", "name")
    return [row["name"] for row in first.collect()]


def parse_all_columns(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Typed rows with every column that a header names, known to the layout or not.

    Known columns come first.  The output schema follows the data, so the headers
    are read when this is called.
    """
    found = header_names(lines, releases)
    return parse_lines(lines, releases, (*SCHOOL_FIELD_NAMES, *(n for n in found if n not in SCHOOL_FIELD_NAMES)))


def header_layouts(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Per chunk: ``archive, member, chunk, census_year`` and its header names."""
    decoded = decode_lines(lines.filter(F.col("line_no") == 1).select(*LINE_KEYS, "line"), releases)
    years = materialize(archive_charsets(releases).select("archive", "census_year"), "sides")
    return chunk_headers(decoded, columns=()).join(years, "archive", "left").select(
        *CHUNK_KEYS, "census_year", "header"
    )
