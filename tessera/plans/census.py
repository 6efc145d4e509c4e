"""Census jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the input tables and
returns a DataFrame.  Jobs that publish (the current census, the merged
history, the quarantine, the rule violations) write their catalog table and
return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import analytics, approx, explore, identity, imputation, quality
from tessera.operators.current import (
    current_candidates,
    current_census,
    latest_history,
    merge_history,
    merged_history,
)
from tessera.operators.dimension import school_versions
from tessera.operators.nearest import nearest_secondary_schools
from tessera.operators.parse import LINE_KEYS, parse_lines, quarantine_lines
from tessera.operators.releases import latest_release_per_year, release_charsets
from tessera.plans.workspace import materialize
from tessera.sinks.parts import update_parts
from tessera.sinks.tables import publish_table
from tessera.sources.tables import read_table

CURRENT_TABLE = "census_schools"
HISTORY_TABLE = "census_history"
DIMENSION_TABLE = "school_dimension"
QUARANTINE_TABLE = "census_quarantine"
RULES_TABLE = "census_row_rules"

# The analyst's municipality and census year.
MUNICIPALITY = 2932408
CENSUS_YEAR = 2025


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "school_lines")


def _releases(spark, tables_dir):
    return read_table(spark, tables_dir, "census_releases")


def _history(spark, tables_dir):
    return read_table(spark, tables_dir, "schools")


def _municipalities(spark, tables_dir):
    return read_table(spark, tables_dir, "municipalities")


def _current(spark, tables_dir) -> DataFrame:
    return current_census(_lines(spark, tables_dir), _releases(spark, tables_dir))


def _merged(spark, tables_dir, *columns: str) -> DataFrame:
    """The merged history with its keys and ``columns``; by default all."""
    tables = (_history(spark, tables_dir), _lines(spark, tables_dir), _releases(spark, tables_dir))
    return merged_history(*tables, columns=columns) if columns else merged_history(*tables)


def year_release_lines(spark: SparkSession, tables_dir: str, census_year: int) -> DataFrame:
    """Staged lines of the latest release of ``census_year``."""
    chosen = latest_release_per_year(_releases(spark, tables_dir)).filter(F.col("census_year") == census_year)
    return _lines(spark, tables_dir).join(materialize(chosen.select("archive"), "sides"), "archive", "left_semi")


# Parsing and publishing -----------------------------------------------------


def parse_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every parseable staged line, replays once."""
    return parse_lines(_lines(spark, tables_dir), _releases(spark, tables_dir))


def quarantine_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparseable staged lines, stored as their own table and read back."""
    bad = quarantine_lines(_lines(spark, tables_dir), _releases(spark, tables_dir))
    return publish_table(bad, QUARANTINE_TABLE)


def infer_staged_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One inferred type per header column, from every staged value."""
    return quality.infer_types(_lines(spark, tables_dir), _releases(spark, tables_dir))


def load_current_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the current census as catalog table ``census_schools``; return it."""
    return publish_table(_current(spark, tables_dir), CURRENT_TABLE)


def merge_into_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the current census into the stored ``census_history``, of which only changed years are replaced."""
    merged = merge_history(
        _history(spark, tables_dir),
        current_candidates(_lines(spark, tables_dir), _releases(spark, tables_dir)),
    )
    return update_parts(merged, HISTORY_TABLE, F.col("NU_ANO_CENSO"))


def school_history_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored school dimension up to date: versions closed in earlier years are not written again."""
    versions = school_versions(merge_into_history(spark, tables_dir))
    return update_parts(versions, DIMENSION_TABLE, F.coalesce("valid_to", F.lit(9999)))


def charsets_per_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_charsets(_releases(spark, tables_dir))


def authoritative_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_release_per_year(_releases(spark, tables_dir)).select(
        "census_year", "release_id", "archive", "n_releases"
    )


def history_current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_history(_history(spark, tables_dir))


# Analytics over the merged history -------------------------------------------


def schools_per_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.schools_per_municipality(_merged(spark, tables_dir, "CO_MUNICIPIO", "TP_SITUACAO_FUNCIONAMENTO"), _municipalities(spark, tables_dir))


def enrolment_by_state_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.enrolment_by_state_dependency(_merged(spark, tables_dir, "SG_UF", "TP_DEPENDENCIA", "QT_MAT_BAS"))


def enrolment_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.enrolment_year_over_year(_merged(spark, tables_dir, "QT_MAT_BAS"))


def top_municipalities_by_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_municipalities_by_enrolment(_merged(spark, tables_dir, "CO_MUNICIPIO", "QT_MAT_BAS"), k=10)


def school_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.school_lifespan(_merged(spark, tables_dir, "TP_SITUACAO_FUNCIONAMENTO"))


def new_and_closed_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.new_and_closed_schools(_merged(spark, tables_dir, "TP_SITUACAO_FUNCIONAMENTO"))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.status_transitions(_merged(spark, tables_dir, "TP_SITUACAO_FUNCIONAMENTO"))


def pupils_per_teacher(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.pupils_per_teacher(_merged(spark, tables_dir, "CO_MUNICIPIO", "TP_SITUACAO_FUNCIONAMENTO", "QT_MAT_BAS", "QT_DOC_BAS"))


def internet_access_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.internet_access_share(_merged(spark, tables_dir, "SG_UF", "TP_SITUACAO_FUNCIONAMENTO", "IN_INTERNET"))


def rural_urban_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rural_urban_share(_merged(spark, tables_dir, "SG_UF", "TP_LOCALIZACAO"))


def enrolment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.enrolment_quantiles(_merged(spark, tables_dir, "SG_UF", "TP_SITUACAO_FUNCIONAMENTO", "QT_MAT_BAS"))


def enrolment_rank_within_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.enrolment_rank_within_state(_merged(spark, tables_dir, "SG_UF", "TP_SITUACAO_FUNCIONAMENTO", "QT_MAT_BAS"))


def municipality_year_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.municipality_year_matrix(_merged(spark, tables_dir, "CO_MUNICIPIO"), _municipalities(spark, tables_dir))


def school_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.school_name_changes(_merged(spark, tables_dir, "NO_ENTIDADE"))


def schools_missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.missing_coordinates(_current(spark, tables_dir))


def accent_insensitive_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.accent_insensitive_search(_current(spark, tables_dir), "INTEGRACAO")


def approx_distinct_schools_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_lines(
        _lines(spark, tables_dir),
        _releases(spark, tables_dir),
        columns=("NU_ANO_CENSO", "SG_UF", "CO_ENTIDADE"),
        dedupe=False,
    )
    return approx.distinct_schools_by_state(parsed)


def frequent_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_lines(_lines(spark, tables_dir), _releases(spark, tables_dir), columns=("CO_MUNICIPIO",))
    return approx.frequent_values(parsed, "CO_MUNICIPIO", threshold=0.01)


def stratified_school_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _current(spark, tables_dir).filter(F.col("NU_ANO_CENSO") == CENSUS_YEAR)
    return approx.stratified_sample(current, "SG_UF", fraction=0.01, seed=2025)


def school_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes linked through shared (municipality, accent-free name) keys, by component."""
    return identity.identity_clusters(_merged(spark, tables_dir, "CO_MUNICIPIO", "NO_ENTIDADE"))


def enrolment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.enrolment_forecast(_merged(spark, tables_dir))


# Quality checks -------------------------------------------------------------


def chunk_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.chunk_inventory(_lines(spark, tables_dir))


def duplicate_records_in_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_records(_lines(spark, tables_dir), _releases(spark, tables_dir))


def history_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.history_duplicates(_history(spark, tables_dir))


def null_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_token_profile(_lines(spark, tables_dir), _releases(spark, tables_dir))


def header_union_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.header_union_schema(_lines(spark, tables_dir), _releases(spark, tables_dir))


def member_layout_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.layout_drift(_lines(spark, tables_dir), _releases(spark, tables_dir))


def leading_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.leading_header_columns(_lines(spark, tables_dir), _releases(spark, tables_dir), CENSUS_YEAR, n=30)


def decimal_comma_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.decimal_comma_values(_lines(spark, tables_dir), _releases(spark, tables_dir))


def release_correction_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.release_correction_diff(_lines(spark, tables_dir), _releases(spark, tables_dir), 2024)


def reconcile_history_2019(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_history(latest_history(_history(spark, tables_dir)), _current(spark, tables_dir), 2019)


def census_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    broken = quality.row_validation(_current(spark, tables_dir), _municipalities(spark, tables_dir))
    return publish_table(broken, RULES_TABLE)


# The analyst's exploration --------------------------------------------------


def filter_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.filter_equals(_history(spark, tables_dir), "CO_MUNICIPIO", MUNICIPALITY)


def project_view_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.select_columns(_history(spark, tables_dir))


def search_school_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.search(_history(spark, tables_dir))


def flag_name_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.flag_match(
        _history(spark, tables_dir), "NO_ENTIDADE", "integração", ["NU_ANO_CENSO", "CO_ENTIDADE", "loaded_at"]
    )


def municipality_search(
    spark: SparkSession,
    tables_dir: str,
    census_year: int = CENSUS_YEAR,
    municipality: int = MUNICIPALITY,
    pattern: str = explore.NAME_PATTERN,
    member: str | None = None,
) -> DataFrame:
    """Schools of one municipality in one census year whose name matches ``pattern``.

    ``member`` is the path of one file inside the year's archive; by default all
    of its files are read.  Repeated lines are taken out of the matches only.
    """
    lines = year_release_lines(spark, tables_dir, census_year)
    if member is not None:
        lines = lines.filter(F.col("member") == member)
    columns = ("CO_MUNICIPIO", *explore.VIEW_COLUMNS)
    parsed = parse_lines(lines, _releases(spark, tables_dir), columns=columns, dedupe=False, extra=("member",))
    own = explore.search(explore.filter_equals(parsed, "CO_MUNICIPIO", municipality), "NO_ENTIDADE", pattern)
    return explore.select_columns(own.dropDuplicates(LINE_KEYS))


def census_summary_report(
    spark: SparkSession,
    tables_dir: str,
    census_year: int = CENSUS_YEAR,
    municipality: int = MUNICIPALITY,
    pattern: str = explore.NAME_PATTERN,
) -> DataFrame:
    """The analyst's figures for one census year, all from one pass."""
    lines = year_release_lines(spark, tables_dir, census_year)
    parsed = parse_lines(lines, _releases(spark, tables_dir), columns=("CO_MUNICIPIO", "NO_ENTIDADE"))
    return explore.summary_report(parsed, census_year, municipality, pattern)


def municipality_snapshot(spark: SparkSession, tables_dir: str, municipality: int = MUNICIPALITY) -> DataFrame:
    """One municipality's current rows, cached once and reused for count, listing and search."""
    snapshot = explore.filter_equals(_current(spark, tables_dir), "CO_MUNICIPIO", municipality).cache()
    snapshot.count()
    explore.select_columns(snapshot).count()
    explore.search(snapshot).count()
    return snapshot


def nearest_secondary_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each active primary school without secondary classes, the nearest active school that has them."""
    return nearest_secondary_schools(_current(spark, tables_dir))


def impute_location_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A predicted urban/rural code for each row of the merged history that lacks one."""
    return imputation.impute_locations(_merged(spark, tables_dir))
