"""Reading the input tables of a census deployment.

Tables are Parquet, one per name, under a folder given by the caller:
``census_releases`` (the release manifest), ``fetch_attempts`` (download log),
``archive_blobs`` (downloaded archives), ``school_lines`` (staged lines of the
school CSV members), ``schools`` (typed history) and ``municipalities``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
