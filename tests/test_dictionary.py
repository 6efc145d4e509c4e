"""Data dictionaries from the archives and the check of the files against them."""

from __future__ import annotations

import io
import re
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import normalize, spark_rows
from reference_parse import CHARSETS, _split
from tessera.functions.text import NULL_TOKENS
from tessera.operators.dictionary import read_dictionaries
from tessera.operators.releases import latest_release_per_year
from tessera.plans.census import CURRENT_TABLE
from tessera.plans.members import check_dictionaries
from tessera.sources.tables import read_table

NUMBER = re.compile(r"[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)([eE][+-]?[0-9]+)?")


def _dictionary(blobs, archive):
    own = [b for b in blobs if b["archive"] == archive]
    found = {}
    if own:
        content = max(own, key=lambda b: b["fetched_at"])["content"]
        if zipfile.is_zipfile(io.BytesIO(content)):
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                for name in [n for n in z.namelist() if "Dicionário de Dados" in n][:1]:
                    lines = [_split(x) for x in z.read(name).decode("latin-1").splitlines()]
                    for name, description, kind in lines[1:]:
                        found.setdefault(name, (description, kind))
    return found


def _expected(tables):
    releases = pq.read_table(f"{tables}/census_releases.parquet").to_pylist()
    charset = {r["archive"]: CHARSETS[r["encoding"].strip().lower()] for r in releases}
    lines = {}
    for r in pq.read_table(f"{tables}/member_lines.parquet").to_pylist():
        lines[r["archive"], r["member"], r["chunk"], r["line_no"]] = _split(r["line"].decode(charset[r["archive"]]).removesuffix("\r"))
    blobs, rows = pq.read_table(f"{tables}/archive_blobs.parquet").to_pylist(), []
    for archive in {key[0] for key in lines}:
        listed = _dictionary(blobs, archive)
        heads = {key[:3]: fields for key, fields in lines.items() if key[0] == archive and key[3] == 1}
        header, wrong = next(iter(heads.values())), {}
        for key, fields in lines.items():
            if key[3] > 1 and key[:3] in heads and len(fields) == len(header):
                for name, value in zip(header, fields, strict=True):
                    if value and value not in NULL_TOKENS and not NUMBER.fullmatch(value.strip()):
                        wrong[name] = wrong.get(name, 0) + 1
        for name in {*header, *listed}:
            description, kind = listed.get(name, (None, None))
            position = header.index(name) + 1 if name in header else None
            rows.append((archive, name, position, description, kind, wrong.get(name, 0) if kind == "Num" else None))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_plain_reading(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = check_dictionaries(spark, tables)
    assert spark_rows(found) == normalize(_expected(tables))
    releases = latest_release_per_year(read_table(spark, tables, "census_releases"))
    newest = found.where("description is not null").join(releases, "archive").orderBy(F.desc("census_year")).first()
    comments = {r["col_name"]: r["comment"] for r in spark.sql(f"DESCRIBE {CURRENT_TABLE}").collect()}
    described = found.where(F.col("archive") == newest["archive"]).where("description is not null").collect()
    assert described
    assert all(comments[r.column_name] == r.description for r in described if r.column_name in comments)


def test_made_up_archives(spark):
    """Made-up archives: repeated names, quotes, no dictionary, and no archive at all."""
    def archive(files):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            for name, text in files.items():
                z.writestr(name, text.encode("latin-1"))
        return out.getvalue()

    name = "anexos/ANEXO - Dicionário de Dados.CSV"
    rows = [
        ("a.zip", 1, archive({name: "NOME;DESCRICAO;TIPO\nOLD;old;Num\n"})),
        ("a.zip", 2, archive({name: 'TIPO;NOME;DESCRICAO\r\nNum;X;"a; ""b"" é"\r\nChar;X;second\r\nChar;;none\r\n'})),
        ("b.zip", 1, archive({"dados.csv": "NOME\nX\n"})),
        ("c.zip", 1, b"<html>not found</html>"),
    ]
    df = spark.createDataFrame(rows, "archive string, at int, content binary")
    df = df.select("archive", F.timestamp_seconds("at").cast("timestamp_ntz").alias("fetched_at"), "content")
    assert [tuple(r) for r in read_dictionaries(df).collect()] == [("a.zip", "X", 'a; "b" é', "Num")]
