"""A plain-Python parser of staged lines, used as the brute-force check of the Spark parser."""

from __future__ import annotations

import csv
import re

import pyarrow.parquet as pq

from tessera.functions.text import NULL_TOKENS
from tessera.sources.layout import SCHOOL_COLUMNS

CHARSETS = {"latin1": "latin-1", "latin-1": "latin-1", "iso-8859-1": "latin-1", "utf-8": "utf-8", "utf8": "utf-8"}
DECIMAL = re.compile(r"^[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _split(text):
    return next(csv.reader([text], delimiter=";", quotechar='"', doublequote=True, strict=False))


def _typed(value, kind):
    if value is None or value == "" or value in NULL_TOKENS:
        return None
    if kind in ("int", "bigint"):
        if not INTEGER.match(value):
            return None
        number = int(value)
        limit = 2**31 if kind == "int" else 2**63
        return number if -limit <= number < limit else None
    if kind == "double":
        text = value.strip()
        return float(text.replace(",", ".")) if DECIMAL.match(text) else None
    if kind == "boolean":
        return {"1": True, "0": False}.get(value.strip())
    return value


def parse_folder(tables_dir, archives=None):
    """(kept rows as dicts, bad lines as dicts), replays once."""
    releases = pq.read_table(f"{tables_dir}/census_releases.parquet").to_pylist()
    latest = {}
    for r in releases:
        key = (r["published_at"], r["release_id"])
        if r["archive"] not in latest or key > latest[r["archive"]][0]:
            latest[r["archive"]] = (key, CHARSETS.get(r["encoding"].strip().lower()))
    lines = pq.read_table(f"{tables_dir}/school_lines.parquet").to_pylist()
    unique = {}
    for r in lines:
        if archives is None or r["archive"] in archives:
            unique[(r["archive"], r["member"], r["chunk"], r["line_no"])] = r["line"]
    decoded = {}
    for key, raw in unique.items():
        charset = latest.get(key[0], (None, None))[1]
        try:
            text = raw.decode(charset) if charset else None
        except UnicodeDecodeError:
            text = None
        if text is not None and text.endswith("\r"):
            text = text[:-1]
        decoded[key] = text
    headers = {k[:3]: _split(t) for k, t in decoded.items() if k[3] == 1 and t is not None}
    kept, bad = [], []
    for key, text in decoded.items():
        if key[3] == 1:
            continue
        header = headers.get(key[:3])
        fields = _split(text) if text is not None else None
        if text is None or header is None or len(fields) != len(header):
            bad.append(dict(archive=key[0], member=key[1], chunk=key[2], line_no=key[3],
                            n_fields=None if fields is None else len(fields),
                            n_expected=None if header is None else len(header), line_text=text,
                            reason="charset" if text is None else "field count"))
            continue
        by_name = {}
        for name, value in zip(header, fields):
            by_name.setdefault(name, value)
        row = dict(archive=key[0], chunk=key[2], line_no=key[3])
        for name, kind in SCHOOL_COLUMNS:
            row[name] = _typed(by_name.get(name), kind)
        kept.append(row)
    return kept, bad
