"""Column expressions: charsets, delimited fields, null markers, numbers, names."""

from tessera.functions.charsets import canonical_charset, decode_bytes
from tessera.functions.delimited import split_fields, unquote
from tessera.functions.numbers import (
    format_count,
    parse_decimal_comma,
    parse_flag,
    parse_integer,
    size_mib,
)
from tessera.functions.text import (
    NULL_TOKENS,
    contains_regex,
    is_null_token,
    normalize_blanks_upper,
    normalize_nulls,
    strip_accents,
)

__all__ = [
    "NULL_TOKENS",
    "canonical_charset",
    "contains_regex",
    "decode_bytes",
    "format_count",
    "is_null_token",
    "normalize_blanks_upper",
    "normalize_nulls",
    "parse_decimal_comma",
    "parse_flag",
    "parse_integer",
    "size_mib",
    "split_fields",
    "strip_accents",
    "unquote",
]
