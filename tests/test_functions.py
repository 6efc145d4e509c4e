"""Column functions on hand-built values, including odd ones."""

from pyspark.sql import functions as F

from tessera.functions import (
    canonical_charset,
    contains_regex,
    decode_bytes,
    format_count,
    normalize_nulls,
    parse_decimal_comma,
    size_mib,
    split_fields,
    strip_accents,
    unquote,
)
from tessera.functions.text import NULL_TOKENS


def test_contains_regex_folds_unicode_case_and_keeps_accents(spark):
    df = spark.createDataFrame([("INTEGRAÇÃO",), ("integracao",), (None,)], "name string")
    got = [r[0] for r in df.select(contains_regex("name", "integração")).collect()]
    assert got == [True, False, False]


def test_decimal_comma(spark):
    values = ["12,5", "-0,25", ",5", "1,5e2", "1.5", "1.234,5", "abc", " 7 ", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_decimal_comma("v")).collect()]
    assert got == [12.5, -0.25, 0.5, 150.0, None, None, None, 7.0, None]


def test_null_tokens_and_near_misses(spark):
    values = list(NULL_TOKENS) + ["", "Na", " NA", "nullish"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_nulls("v")).collect()]
    assert got == [None] * (len(NULL_TOKENS) + 1) + ["Na", " NA", "nullish"]


def test_size_mib_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1310720,), (0,), (1048576 * 3 + 1,)], "n long")
    assert [r[0] for r in df.select(size_mib("n")).collect()] == [1.2, 0.0, 3.0]


def test_format_count(spark):
    df = spark.createDataFrame([(181939,), (0,), (1234567,)], "n long")
    assert [r[0] for r in df.select(format_count("n")).collect()] == ["181,939", "0", "1,234,567"]


def test_charset_labels(spark):
    labels = ["latin1", " Latin-1 ", "ISO-8859-1", "utf-8", "UTF8", "cp1252", "ebcdic"]
    df = spark.createDataFrame([(v,) for v in labels], "v string")
    got = [r[0] for r in df.select(canonical_charset("v")).collect()]
    assert got == ["ISO-8859-1", "ISO-8859-1", "ISO-8859-1", "UTF-8", "UTF-8", "windows-1252", None]


def test_decode_bytes_per_charset(spark):
    rows = [
        (bytearray("SÃO JOÃO".encode("latin-1")), "ISO-8859-1"),
        (bytearray("SÃO JOÃO".encode("utf-8")), "UTF-8"),
        (bytearray(b"RUA \x96 A"), "UTF-8"),
        (bytearray(b"caf\xe9 \x80"), "windows-1252"),
        (bytearray(b"x"), None),
    ]
    df = spark.createDataFrame(rows, "b binary, cs string")
    got = [r[0] for r in df.select(decode_bytes("b", "cs")).collect()]
    assert got == ["SÃO JOÃO", "SÃO JOÃO", None, "café €", None]


def test_split_and_unquote(spark):
    # Made-up lines in the publisher's dialect.
    lines = ['1;"A ""B""; C";x', "a;;", 'plain;"q"', ";"]
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = [list(r[0]) for r in df.select(F.transform(split_fields("v"), unquote)).collect()]
    assert got == [["1", 'A "B"; C', "x"], ["a", "", ""], ["plain", "q"], ["", ""]]


def test_strip_accents(spark):
    df = spark.createDataFrame([("Integração",), ("ÀÉÎÕÜ ç ñ",), (None,)], "v string")
    got = [r[0] for r in df.select(strip_accents("v")).collect()]
    assert got == ["Integracao", "AEIOU c n", None]
