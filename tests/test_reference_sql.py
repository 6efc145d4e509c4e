"""Queries over the raw tables against their reference SQL run in DuckDB."""

import pytest

from helpers import duckdb_rows, spark_rows
from tessera.operators import current, explore, fetchlog, quality, releases
from tessera.plans import archives, census

CASES = {
    "fetch_history_summary": (archives.fetch_history_summary, fetchlog.FETCH_HISTORY_SUMMARY_SQL),
    "census_fetch_resume": (archives.census_fetch_resume, fetchlog.URLS_TO_RESUME_SQL),
    "republished_archives": (archives.republished_archives, fetchlog.REPUBLISHED_ARCHIVES_SQL),
    "release_charsets": (census.charsets_per_release, releases.RELEASE_CHARSETS_SQL),
    "latest_release_per_year": (census.authoritative_releases, releases.LATEST_RELEASE_PER_YEAR_SQL),
    "filter_municipality": (census.filter_municipality, explore.FILTER_MUNICIPALITY_SQL),
    "project_view_columns": (census.project_view_columns, explore.PROJECT_VIEW_COLUMNS_SQL),
    "search_school_names": (census.search_school_names, explore.SEARCH_SCHOOL_NAMES_SQL),
    "flag_name_match": (census.flag_name_match, explore.FLAG_NAME_MATCH_SQL),
    "chunk_inventory": (census.chunk_inventory, quality.CHUNK_INVENTORY_SQL),
    "history_duplicate_report": (census.history_duplicate_report, quality.HISTORY_DUPLICATES_SQL),
    "history_latest_rows": (census.history_current_rows, current.LATEST_HISTORY_SQL),
}
TABLES = ["fetch_attempts", "census_releases", "schools", "school_lines"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    tables = f"{data_root}/{folder}"
    got = spark_rows(job(spark, tables))
    assert got == duckdb_rows(tables, sql, TABLES)
