"""Charset labels and byte decoding, evaluated inside the JVM.

Publishers spell charset labels loosely (``latin1``, `` Latin-1 ``, ``utf-8``).
``canonical_charset`` maps them to the names Java knows; ``decode_bytes``
turns raw line bytes into text, or null when the bytes are not valid in that
charset, so bad lines can be set aside instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings (compared trimmed and lower-cased) and their canonical charset.
CHARSET_ALIASES = {
    "latin1": "ISO-8859-1",
    "latin-1": "ISO-8859-1",
    "iso-8859-1": "ISO-8859-1",
    "iso_8859_1": "ISO-8859-1",
    "l1": "ISO-8859-1",
    "utf-8": "UTF-8",
    "utf8": "UTF-8",
    "cp1252": "windows-1252",
    "windows-1252": "windows-1252",
}


def _cp1252_tables() -> tuple[str, str, str]:
    """Bytes 0x80-0x9F decode to C1 controls under ISO-8859-1; windows-1252
    gives most of them printable characters and leaves five undefined."""
    c1_chars, mapped, undefined = [], [], []
    for byte in range(0x80, 0xA0):
        try:
            target = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            undefined.append(chr(byte))
            continue
        c1_chars.append(chr(byte))
        mapped.append(target)
    return "".join(c1_chars), "".join(mapped), "".join(undefined)


_CP1252_FROM, _CP1252_TO, _CP1252_UNDEFINED = _cp1252_tables()


def canonical_charset(label: Column | str) -> Column:
    """Canonical charset name for a label, or null for an unknown label."""
    key = F.lower(F.trim(F.col(label) if isinstance(label, str) else label))
    expr = None
    for alias, name in CHARSET_ALIASES.items():
        expr = F.when(key == alias, F.lit(name)) if expr is None else expr.when(key == alias, F.lit(name))
    return expr


def decode_bytes(data: Column | str, charset: Column | str) -> Column:
    """Decode ``data`` with the row's canonical ``charset``.

    Null when the bytes are invalid in that charset or the charset is unknown.
    ISO-8859-1 maps every byte; UTF-8 is validated, not replaced; windows-1252
    is ISO-8859-1 with its C1 range remapped and five bytes undefined.
    """
    data = F.col(data) if isinstance(data, str) else data
    charset = F.col(charset) if isinstance(charset, str) else charset
    as_utf8 = data.cast("string")
    latin1 = F.decode(data, "ISO-8859-1")
    undefined_cp1252 = F.regexp_like(latin1, F.lit("[" + _CP1252_UNDEFINED + "]"))
    return (
        F.when(charset == "ISO-8859-1", latin1)
        .when(charset == "UTF-8", F.when(F.is_valid_utf8(as_utf8), as_utf8))
        .when(
            charset == "windows-1252",
            F.when(~undefined_cp1252, F.translate(latin1, _CP1252_FROM, _CP1252_TO)),
        )
    )
