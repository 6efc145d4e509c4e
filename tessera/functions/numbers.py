"""Number parsing and formatting in the publisher's conventions.

Spark's CSV reader mis-reads decimal commas (``12,5`` becomes 125 in a decimal
column), so numbers are read as text and converted with these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed integer, blanks allowed around it.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Sign, digits with an optional comma and digits (or a comma and digits), exponent.
DECIMAL_COMMA_PATTERN = r"^[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(value: Column | str, data_type: str = "bigint") -> Column:
    """Integer text to ``data_type``; anything else (or an overflow) is null."""
    value = _col(value)
    return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(data_type))


def parse_decimal_comma(value: Column | str) -> Column:
    """Decimal-comma text (``-12,5``, ``,5``, ``1,5e2``) to double; others null."""
    text = F.trim(_col(value))
    return F.when(
        text.rlike(DECIMAL_COMMA_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast("double"),
    )


def parse_flag(value: Column | str) -> Column:
    """``1`` is true and ``0`` false; anything else is null."""
    text = F.trim(_col(value))
    return F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))


def parse_by_prefix(value: Column | str, data_type: str) -> Column:
    """Text of a column known only by its name's prefix: plain digits or 1 and 0, with no blanks around them."""
    value = _col(value)
    if data_type == "bigint":
        return F.when(value.rlike(r"^[+-]?[0-9]+\z"), value.try_cast("bigint"))
    if data_type == "boolean":
        return F.when(value == "1", F.lit(True)).when(value == "0", F.lit(False))
    return value


def size_mib(n_bytes: Column | str) -> Column:
    """Bytes in MiB to one decimal, halves rounded to even (1,310,720 -> 1.2)."""
    return F.bround(_col(n_bytes).cast("double") / F.lit(1048576.0), 1)


def format_count(n: Column | str) -> Column:
    """Integer with a comma every three digits and no decimals (181,939)."""
    return F.format_number(_col(n), 0)
