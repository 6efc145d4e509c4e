"""Text functions: null markers, name normalisation, searches.

All are Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing: the empty string and these exact, case-sensitive
# markers (the default missing-value markers of the pandas CSV reader).
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(value: Column | str, tokens=NULL_TOKENS) -> Column:
    """True for a non-empty missing-value marker; exact match, case kept."""
    return _col(value).isin(list(tokens))


def normalize_nulls(value: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null for empty fields and missing-value markers; other text verbatim."""
    value = _col(value)
    return F.when((value != "") & ~value.isin(list(tokens)), value)


def contains_regex(value: Column | str, pattern: str, case: bool = False, na: bool = False) -> Column:
    """Unanchored Java regex search; ``case=False`` folds case with Unicode rules.

    A null value gives ``na`` instead of null, so negated filters keep such rows.
    """
    flags = "(?u)" if case else "(?iu)"
    return F.coalesce(_col(value).rlike(flags + pattern), F.lit(na))


def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Built from the Unicode database for the Latin, Greek and Cyrillic blocks,
    so ``translate`` can drop accents without leaving the JVM.
    """
    src, dst = [], []
    for code in range(0x00C0, 0x0530):
        ch = chr(code)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    for code in range(0x1E00, 0x1F00):
        ch = chr(code)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _UNACCENTED = _accent_table()


def strip_accents(value: Column | str) -> Column:
    """Remove accents: decompose precomposed letters, drop combining marks."""
    return F.regexp_replace(F.translate(_col(value), _ACCENTED, _UNACCENTED), r"\p{M}+", "")


def normalize_blanks_upper(value: Column | str) -> Column:
    """Trim, collapse runs of blanks to one space and upper-case (Unicode rules)."""
    return F.upper(F.regexp_replace(F.trim(_col(value)), r"\s+", " "))
