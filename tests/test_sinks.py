"""Publishing: table swaps, day partitions, Latin-1 extracts read back by the parser."""

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from tessera.operators.parse import parse_lines
from tessera.sinks.extracts import write_extracts
from tessera.sources.archives import read_staged_lines
from tessera.sources.layout import SCHOOL_FIELD_NAMES


def test_extracts_round_trip_through_parser(spark, scratch_dir, sf001):
    from tessera.operators.current import current_census
    from tessera.sources.tables import read_table

    current = current_census(read_table(spark, sf001, "school_lines"), read_table(spark, sf001, "census_releases"))
    current = current.filter(F.col("CO_MUNICIPIO").isin(2932408, 3500105)).cache()
    counts = {r.CO_MUNICIPIO: r.n_rows for r in write_extracts(current, scratch_dir, "CO_MUNICIPIO", SCHOOL_FIELD_NAMES).collect()}
    files = spark.read.text(f"{scratch_dir}/*/*.csv").select(F.input_file_name().alias("path")).distinct()
    staged = files.select(F.lit("x.zip").alias("archive"), F.col("path").alias("member"), "path")
    lines = read_staged_lines(staged)
    releases = spark.createDataFrame(
        [(1, 2025, "u", "x.zip", "m", "ISO-8859-1", ";", ",", None)],
        "release_id long, census_year int, url string, archive string, member string, encoding string, "
        "separator string, decimal_mark string, published_at timestamp",
    )
    back = parse_lines(lines, releases, dedupe=False).select(*SCHOOL_FIELD_NAMES)
    assert spark_rows(back) == spark_rows(current.select(*SCHOOL_FIELD_NAMES))
    assert sum(counts.values()) == current.count()
