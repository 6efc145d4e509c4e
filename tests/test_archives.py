"""ZIP jobs on archives the tests build, odd names and broken content included."""

import io
import os
import zipfile

from pyspark.sql import functions as F

from tessera.sources.archives import list_members, member_lines, read_staged_lines, unpack_members


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return bytearray(buf.getvalue())


def _archives(spark):
    # Made-up archives: a school file, an unsafe member path, a decoy and an HTML error page.
    good = _zip({"d/": b"", "d/escolas.csv": b"A;B\r\n1;2\n3;4", "../fora.csv": b"x\n", "DICT.CSV": b"y"})
    rows = [
        ("a.zip", "2026-01-01 00:00:00", good),
        ("b.zip", "2026-01-01 00:00:00", bytearray(b"<html>404</html>")),
    ]
    return spark.createDataFrame(rows, "archive string, fetched_at string, content binary").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz")
    )


def test_list_members(spark):
    got = {(r.archive, r.member, r.is_dir, r.n_bytes, r.error) for r in list_members(_archives(spark)).collect()}
    assert ("a.zip", "d/", True, 0, None) in got
    assert ("a.zip", "../fora.csv", False, 2, None) in got
    assert ("b.zip", None, None, None, "not a zip") in got


def test_unpack_stays_in_staging_and_reports_errors(spark, scratch_dir):
    wanted = spark.createDataFrame(
        [("a.zip", "d/escolas.csv"), ("a.zip", "../fora.csv"), ("a.zip", "nope.csv"), ("b.zip", "x.csv"), ("c.zip", "x.csv")],
        "archive string, member string",
    )
    report = {(r.archive, r.member): r for r in unpack_members(wanted, _archives(spark), f"{scratch_dir}/stage").collect()}
    assert (report[("a.zip", "d/escolas.csv")].n_bytes, report[("a.zip", "d/escolas.csv")].n_lines) == (12, 3)
    assert report[("a.zip", "nope.csv")].error == "missing member"
    assert report[("b.zip", "x.csv")].error == "not a zip"
    assert report[("c.zip", "x.csv")].error == "missing archive"
    unsafe = report[("a.zip", "../fora.csv")].path
    assert os.path.dirname(unsafe) == f"{scratch_dir}/stage"
    staged = read_staged_lines(spark.createDataFrame([r for r in report.values()]))
    lines = sorted((r.member, r.line_no, bytes(r.line)) for r in staged.collect())
    assert lines == [
        ("../fora.csv", 1, b"x"),
        ("d/escolas.csv", 1, b"A;B\r"),
        ("d/escolas.csv", 2, b"1;2"),
        ("d/escolas.csv", 3, b"3;4"),
    ]


def test_member_lines_stream(spark):
    wanted = spark.createDataFrame([("a.zip", "d/escolas.csv"), ("b.zip", "x.csv")], "archive string, member string")
    got = sorted((r.line_no, bytes(r.line)) for r in member_lines(wanted, _archives(spark), batch_lines=2).collect())
    assert got == [(1, b"A;B\r"), (2, b"1;2"), (3, b"3;4")]
