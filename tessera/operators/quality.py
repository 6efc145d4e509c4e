"""Checks on staged lines, headers, history and the current census.

Each check is one or two aggregations: staging inventory, duplicate schools,
null-marker profiles, type inference from all values, header layouts and their
drift between years, release-to-release differences and integrity rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import DECIMAL_COMMA_PATTERN, INTEGER_PATTERN, parse_decimal_comma
from tessera.functions.text import NULL_TOKENS, is_null_token, normalize_nulls
from tessera.operators.dedup import latest_by_key
from tessera.functions.delimited import unquote
from tessera.operators.parse import classify_lines, field_values, header_layouts, parse_lines
from tessera.operators.releases import distinct_releases, latest_release_per_year
from tessera.plans.workspace import materialize
from tessera.sources.layout import HISTORY_COLUMNS, SCHOOL_FIELD_NAMES


def chunk_inventory(lines: DataFrame) -> DataFrame:
    """Per staged chunk: staging times, rows, distinct lines, replays, header presence."""
    return (
        lines.groupBy("archive", "member", "chunk")
        .agg(
            F.min("staged_at").alias("first_staged_at"),
            F.max("staged_at").alias("last_staged_at"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("line_no").alias("n_lines"),
            F.max("line_no").alias("max_line_no"),
            F.max(F.col("line_no") == 1).alias("has_header"),
        )
        .withColumn("n_replayed", F.col("n_rows") - F.col("n_lines"))
        .select(
            "archive",
            "member",
            "chunk",
            "first_staged_at",
            "last_staged_at",
            "n_rows",
            "n_lines",
            "n_replayed",
            "max_line_no",
            F.coalesce("has_header", F.lit(False)).alias("has_header"),
        )
    )


def duplicate_records(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Schools on two or more parsed lines of one archive, with distinct contents."""
    parsed = parse_lines(lines, releases, columns=("CO_ENTIDADE",), extra=("text",))
    return (
        parsed.filter(F.col("CO_ENTIDADE").isNotNull())
        .groupBy("archive", "CO_ENTIDADE")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("text").alias("n_variants"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .filter(F.col("n_lines") >= 2)
    )


def history_duplicates(history: DataFrame) -> DataFrame:
    """History (year, school) pairs stored more than once; corrected when reloaded."""
    return (
        history.groupBy("NU_ANO_CENSO", "CO_ENTIDADE")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("loaded_at").alias("n_loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("n_rows") >= 2)
        .withColumn("corrected", F.col("n_loads") > 1)
    )


def null_token_profile(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Per (archive, column): kept lines, empty fields and exact null markers."""
    counts = (
        field_values(lines, releases)
        .groupBy("archive", "column_name")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.count_if(F.col("value") == "").alias("n_empty"),
            F.count_if(is_null_token("value", NULL_TOKENS)).alias("n_tokens"),
        )
    )
    named = header_layouts(lines, releases).select("archive", F.explode("header").alias("column_name")).distinct()
    return named.join(counts, ["archive", "column_name"], "left").fillna(0, ["n_values", "n_empty", "n_tokens"])


def infer_types(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """One type per header column from every non-null value of every parseable line.

    bigint if all values are integers, else double if all are numbers with an
    optional decimal comma, else boolean if all are true/false, else string.
    Partial aggregation keeps one row per column and partition before the
    shuffle.
    """
    values = field_values(lines, releases).select("column_name", normalize_nulls("value").alias("v"))
    v = F.col("v")
    stats = values.groupBy("column_name").agg(
        F.count("v").alias("n"),
        F.bool_and(F.coalesce(v.rlike(INTEGER_PATTERN), F.lit(True))).alias("is_int"),
        F.bool_and(
            F.coalesce(F.trim(v).rlike(DECIMAL_COMMA_PATTERN) | v.rlike(INTEGER_PATTERN), F.lit(True))
        ).alias("is_num"),
        F.bool_and(F.coalesce(F.lower(v).isin("true", "false"), F.lit(True))).alias("is_bool"),
    )
    data_type = (
        F.when(F.coalesce("n", F.lit(0)) == 0, "string")
        .when(F.col("is_int"), "bigint")
        .when(F.col("is_num"), "double")
        .when(F.col("is_bool"), "boolean")
        .otherwise("string")
    )
    named = header_layouts(lines, releases).select(F.explode("header").alias("column_name")).distinct()
    return named.join(stats, "column_name", "left").select("column_name", data_type.alias("data_type"))


def header_union_schema(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Every header column with the years, archives and positions it appears at."""
    heads = header_layouts(lines, releases)
    cols = heads.select("archive", "census_year", F.posexplode("header").alias("pos", "column_name"))
    return cols.groupBy("column_name").agg(
        F.min("census_year").alias("first_year"),
        F.max("census_year").alias("last_year"),
        F.count_distinct("archive").alias("n_archives"),
        F.sort_array(F.collect_set((F.col("pos") + 1).cast("int"))).alias("positions"),
    )


def year_headers(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Per census year, the header of its latest release: ``(census_year, position, column_name)``.

    Fails when that release's chunks carry different headers.
    """
    latest = materialize(latest_release_per_year(releases).select("census_year", "archive"), "sides")
    heads = header_layouts(lines.join(latest.select("archive"), "archive", "left_semi"), releases)
    per_year = heads.drop("census_year").join(latest, "archive").groupBy("census_year").agg(
        F.count_distinct("header").alias("_layouts"), F.any_value("header").alias("header")
    )
    checked = per_year.withColumn(
        "header",
        F.when(F.col("_layouts") == 1, F.col("header")).otherwise(
            F.raise_error(F.concat(F.lit("chunks of census year "), F.col("census_year").cast("string"), F.lit(" have different headers")))
        ),
    )
    return checked.select(
        "census_year", F.posexplode("header").alias("pos", "column_name")
    ).select("census_year", (F.col("pos") + 1).cast("int").alias("position"), "column_name")


def leading_header_columns(lines: DataFrame, releases: DataFrame, census_year: int, n: int = 30) -> DataFrame:
    """The first ``n`` header names of a census year's latest release."""
    heads = year_headers(lines, releases)
    return heads.filter((F.col("census_year") == census_year) & (F.col("position") <= n)).select(
        "position", "column_name"
    )


def layout_drift(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Columns added, removed or moved in each year's header against the previous year's."""
    heads = year_headers(lines, releases)
    years = heads.select("census_year").distinct()
    prev = years.withColumn("prev_year", F.lag("census_year").over(Window.orderBy("census_year")))
    pairs = prev.filter(F.col("prev_year").isNotNull())
    new = pairs.join(heads, "census_year").select(
        "census_year", "prev_year", "column_name", F.col("position").alias("new_position")
    )
    old = pairs.join(heads.withColumnRenamed("census_year", "prev_year"), "prev_year").select(
        "census_year", "prev_year", "column_name", F.col("position").alias("old_position")
    )
    both = new.join(old, ["census_year", "prev_year", "column_name"], "full_outer")
    change = (
        F.when(F.col("old_position").isNull(), "added")
        .when(F.col("new_position").isNull(), "removed")
        .when(F.col("old_position") != F.col("new_position"), "moved")
    )
    return both.select(
        "census_year", "column_name", change.alias("change"), "old_position", "new_position"
    ).filter(F.col("change").isNotNull())


def decimal_comma_values(lines: DataFrame, releases: DataFrame, column: str = "NU_LATITUDE") -> DataFrame:
    """Decimal-comma text of ``column`` on parsed lines beside its numeric value."""
    kept = classify_lines(lines, releases, columns=(column,)).filter(F.col("reason").isNull())
    raw = normalize_nulls(unquote(F.get("fields", F.get("positions", F.lit(0)))))
    return (
        kept.select("archive", "chunk", "line_no", raw.alias("_raw"))
        .filter(F.col("_raw").isNotNull())
        .select(
            "archive",
            "chunk",
            "line_no",
            F.trim("_raw").alias("lat_text"),
            parse_decimal_comma("_raw").alias("latitude"),
        )
    )


def _null_safe_differs(a: Column, b: Column, tolerance: float | None = None) -> Column:
    same = a.eqNullSafe(b)
    if tolerance is not None:
        close = F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
        same = same | F.coalesce(close, F.lit(False))
    return ~same


def _changed_columns(columns, types=None, tolerance=None) -> Column:
    """Ascending names of the columns whose ``o.`` and ``n.`` values differ."""
    checks = []
    for name in sorted(columns):
        tol = tolerance if types and types.get(name) == "double" else None
        checks.append(F.when(_null_safe_differs(F.col(f"o.{name}"), F.col(f"n.{name}"), tol), F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def release_correction_diff(lines: DataFrame, releases: DataFrame, census_year: int = 2024) -> DataFrame:
    """Schools added, removed or changed between a year's two latest releases."""
    ordered = (
        distinct_releases(releases)
        .filter(F.col("census_year") == census_year)
        .withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy("census_year").orderBy(F.desc("published_at"), F.desc("release_id"))),
        )
        .filter(F.col("_rank") <= 2)
        .select("archive", F.when(F.col("_rank") == 1, "n").otherwise("o").alias("_side"))
    )
    sides = materialize(ordered, "sides")
    selected = lines.join(sides.select("archive"), "archive", "left_semi")
    parsed = parse_lines(selected, releases, dedupe=False).join(sides, "archive")
    parsed = parsed.filter(F.col("CO_ENTIDADE").isNotNull())
    reduced = latest_by_key(
        parsed.select("_side", *SCHOOL_FIELD_NAMES, "chunk", "line_no"), ["_side", "CO_ENTIDADE"], ["chunk", "line_no"]
    )
    old = reduced.filter(F.col("_side") == "o").alias("o")
    new = reduced.filter(F.col("_side") == "n").alias("n")
    joined = old.join(new, F.col("o.CO_ENTIDADE") == F.col("n.CO_ENTIDADE"), "full_outer")
    diff = _changed_columns(SCHOOL_FIELD_NAMES)
    change = (
        F.when(F.col("o.CO_ENTIDADE").isNull(), "added")
        .when(F.col("n.CO_ENTIDADE").isNull(), "removed")
        .when(F.size(diff) > 0, "changed")
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        F.coalesce("o.CO_ENTIDADE", "n.CO_ENTIDADE").alias("CO_ENTIDADE"),
        change.alias("change"),
        F.when(change == "changed", diff).otherwise(empty).alias("columns_changed"),
    ).filter(F.col("change").isNotNull())


def reconcile_history(history_latest: DataFrame, current: DataFrame, census_year: int = 2019) -> DataFrame:
    """Per school of one year: only in history, only in the release, same, or differing columns."""
    compared = [c for c in HISTORY_COLUMNS if c not in ("NU_ANO_CENSO", "CO_ENTIDADE")]
    types = dict(history_latest.dtypes)
    old = history_latest.filter(F.col("NU_ANO_CENSO") == census_year).select("CO_ENTIDADE", *compared).alias("o")
    new = current.filter(F.col("NU_ANO_CENSO") == census_year).select("CO_ENTIDADE", *compared).alias("n")
    joined = old.join(new, F.col("o.CO_ENTIDADE") == F.col("n.CO_ENTIDADE"), "full_outer")
    diff = _changed_columns(compared, types, tolerance=1e-9)
    status = (
        F.when(F.col("n.CO_ENTIDADE").isNull(), "only_history")
        .when(F.col("o.CO_ENTIDADE").isNull(), "only_release")
        .when(F.size(diff) > 0, "differs")
        .otherwise("same")
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        F.coalesce("o.CO_ENTIDADE", "n.CO_ENTIDADE").alias("CO_ENTIDADE"),
        status.alias("status"),
        F.when(status == "differs", diff).otherwise(empty).alias("columns_differing"),
    )


def row_validation(current: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One row per (year, school, rule) broken by a current census row."""
    known = materialize(
        municipalities.select(F.col("CO_MUNICIPIO").alias("_code"), F.col("SG_UF").alias("_uf"), F.lit(True).alias("_known")), "sides")
    rows = current.join(known, F.col("CO_MUNICIPIO") == F.col("_code"), "left")
    parts = F.coalesce(F.col("QT_MAT_INF").cast("bigint"), F.lit(0)) + F.coalesce(F.col("QT_MAT_FUND"), F.lit(0)) + F.coalesce(
        F.col("QT_MAT_MED"), F.lit(0)
    )
    code_uf = F.substring(F.col("CO_MUNICIPIO").cast("string"), 1, 2).try_cast("int")
    rules = [
        ("name_missing", F.col("NO_ENTIDADE").isNull() | (F.trim(F.col("NO_ENTIDADE")) == "")),
        ("municipality_missing", F.col("CO_MUNICIPIO").isNull()),
        ("municipality_unknown", F.col("CO_MUNICIPIO").isNotNull() & F.col("_known").isNull()),
        (
            "state_mismatch",
            F.coalesce(F.col("CO_UF") != code_uf, F.lit(False))
            | F.coalesce(F.col("SG_UF") != F.col("_uf"), F.lit(False)),
        ),
        ("coordinates_missing", F.col("NU_LATITUDE").isNull() | F.col("NU_LONGITUDE").isNull()),
        (
            "active_without_enrolment",
            (F.col("TP_SITUACAO_FUNCIONAMENTO") == 1) & F.col("QT_MAT_BAS").isNull(),
        ),
        ("parts_exceed_total", F.col("QT_MAT_BAS").isNotNull() & (parts > F.col("QT_MAT_BAS"))),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return rows.select(
        "NU_ANO_CENSO", "CO_ENTIDADE", F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("rule")
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
CHUNK_INVENTORY_SQL = """
SELECT archive, member, chunk,
       min(staged_at) AS first_staged_at, max(staged_at) AS last_staged_at,
       count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
       count(*) - count(DISTINCT line_no) AS n_replayed,
       max(line_no) AS max_line_no, bool_or(line_no = 1) AS has_header
FROM school_lines GROUP BY archive, member, chunk
"""

HISTORY_DUPLICATES_SQL = """
SELECT NU_ANO_CENSO, CO_ENTIDADE, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT loaded_at) > 1 AS corrected
FROM schools GROUP BY NU_ANO_CENSO, CO_ENTIDADE HAVING count(*) >= 2
"""
