"""Splitting one delimited line into fields, inside the JVM.

The publisher's dialect: fields separated by ``;``; a field holding ``;`` or
``"`` is wrapped in double quotes with inner quotes doubled.  Lines with no
quote at all (nearly every line) split with a plain ``split``; the rest use a
regular expression that only splits on separators outside quotes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _outside_quotes(sep: str) -> str:
    """A separator followed by an even number of quotes up to the end; possessive, so no line is too long."""
    return re.escape(sep) + '(?=(?:[^"]*+"[^"]*+")*+[^"]*+\\z)'


def split_fields(text: Column | str, sep: str = ";") -> Column:
    """Raw fields of a line, still quoted; keeps empty trailing fields."""
    text = _col(text)
    return F.when(F.instr(text, '"') == 0, F.split(text, re.escape(sep), -1)).otherwise(
        F.split(text, _outside_quotes(sep), -1)
    )


def unquote(field: Column | str) -> Column:
    """Strip the surrounding quotes of a quoted field and undouble inner quotes."""
    field = _col(field)
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
