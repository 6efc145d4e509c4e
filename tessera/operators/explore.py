"""The exploratory steps of a census analysis: filter, project, search, count.

These reproduce what an analyst does with one census table: keep one
municipality, list four columns, search school names with a regular
expression, and count total and matching rows.  Each is a narrow
transformation or a single aggregation, so filters and projections reach the
Parquet scan and both counts come from one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import format_count
from tessera.functions.text import contains_regex

# The analyst's search: any of three name fragments, case ignored.
NAME_PATTERN = "INTEGRA|LAGOA DO PIRES|LAGOA"
# The four columns the analyst lists, in that order.
VIEW_COLUMNS = ("CO_ENTIDADE", "NO_ENTIDADE", "TP_DEPENDENCIA", "TP_LOCALIZACAO")


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``; nulls never match."""
    return df.filter(F.col(column) == F.lit(value))


def select_columns(df: DataFrame, columns: Sequence[str] = VIEW_COLUMNS) -> DataFrame:
    """Named columns in the given order, every row kept."""
    return df.select(*columns)


def leading_columns(df: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` columns of ``df``."""
    return df.select(*df.columns[:n])


def search(df: DataFrame, column: str = "NO_ENTIDADE", pattern: str = NAME_PATTERN) -> DataFrame:
    """Rows whose ``column`` matches ``pattern`` anywhere, case folded; nulls never match."""
    return df.filter(contains_regex(column, pattern))


def flag_match(df: DataFrame, column: str, pattern: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``matched``: the case-folded search result, false for nulls."""
    return df.select(*keep, contains_regex(column, pattern).alias("matched"))


def summary_report(
    parsed: DataFrame,
    census_year: int,
    municipality: int,
    pattern: str = NAME_PATTERN,
) -> DataFrame:
    """Total rows, their formatted total, the municipality's rows and its name matches.

    All four counts come from one aggregation over the rows.
    """
    in_muni = F.coalesce(F.col("CO_MUNICIPIO") == F.lit(municipality), F.lit(False))
    matches = in_muni & contains_regex("NO_ENTIDADE", pattern)
    counts = parsed.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(in_muni).alias("n_municipality"),
        F.count_if(matches).alias("n_matching"),
    )
    return counts.select(
        F.lit(census_year).cast("int").alias("census_year"),
        "n_total",
        format_count("n_total").alias("n_total_text"),
        F.lit(municipality).cast("bigint").alias("municipality"),
        "n_municipality",
        "n_matching",
    )


def municipality_search(
    parsed: DataFrame,
    municipality: int,
    pattern: str = NAME_PATTERN,
    columns: Sequence[str] = VIEW_COLUMNS,
) -> DataFrame:
    """Rows of one municipality whose name matches ``pattern``: filter, then project."""
    return select_columns(search(filter_equals(parsed, "CO_MUNICIPIO", municipality), "NO_ENTIDADE", pattern), columns)


# Reference SQL (DuckDB dialect) over the history table, used by the tests.
FILTER_MUNICIPALITY_SQL = "SELECT * FROM schools WHERE CO_MUNICIPIO = 2932408"

PROJECT_VIEW_COLUMNS_SQL = "SELECT CO_ENTIDADE, NO_ENTIDADE, TP_DEPENDENCIA, TP_LOCALIZACAO FROM schools"

SEARCH_SCHOOL_NAMES_SQL = """
SELECT * FROM schools WHERE regexp_matches(NO_ENTIDADE, 'INTEGRA|LAGOA DO PIRES|LAGOA', 'i')
"""

FLAG_NAME_MATCH_SQL = """
SELECT NU_ANO_CENSO, CO_ENTIDADE, loaded_at,
       coalesce(regexp_matches(NO_ENTIDADE, 'integração', 'i'), false) AS matched
FROM schools
"""
