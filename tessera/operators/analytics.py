"""Census analytics over the merged history or the current census.

Inputs are DataFrames with the history columns (one row per census year and
school).  Groupings by state or municipality use hash aggregation with
map-side partial aggregation; per-school comparisons across years use
windows partitioned by school code, whose groups are at most one row per year.
Rankings inside a state never sort a whole state in one task: they rank the
small histogram of distinct values and join the ranks back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import normalize_blanks_upper, strip_accents
from tessera.plans.workspace import materialize

ACTIVE = 1
CLOSED = 3


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def schools_per_municipality(merged: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Schools and active schools per (year, municipality), with its name and state."""
    counts = (
        merged.filter(F.col("CO_MUNICIPIO").isNotNull())
        .groupBy("NU_ANO_CENSO", "CO_MUNICIPIO")
        .agg(
            F.count(F.lit(1)).alias("n_schools"),
            F.count_if(F.col("TP_SITUACAO_FUNCIONAMENTO") == ACTIVE).alias("n_active"),
        )
    )
    names = materialize(municipalities.select("CO_MUNICIPIO", "NO_MUNICIPIO", "SG_UF"), "sides")
    return counts.join(names, "CO_MUNICIPIO", "left").select(
        "NU_ANO_CENSO", "CO_MUNICIPIO", "NO_MUNICIPIO", "SG_UF", "n_schools", "n_active"
    )


def enrolment_by_state_dependency(merged: DataFrame) -> DataFrame:
    """Enrolment and schools by (year, state, category) with state and year subtotals.

    A rollup; groups formed by a real null state or category are dropped from
    the levels that keep that column, so such rows count only in subtotals.
    """
    rolled = merged.rollup("NU_ANO_CENSO", "SG_UF", "TP_DEPENDENCIA").agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.coalesce(F.sum("QT_MAT_BAS"), F.lit(0)).cast("bigint").alias("enrolment"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1)
    keep = (
        ((F.col("_gid") == 0) & F.col("SG_UF").isNotNull() & F.col("TP_DEPENDENCIA").isNotNull())
        | ((F.col("_gid") == 1) & F.col("SG_UF").isNotNull())
        | (F.col("_gid") == 3)
    )
    return rolled.filter(keep & F.col("NU_ANO_CENSO").isNotNull()).select(
        "NU_ANO_CENSO",
        "SG_UF",
        "TP_DEPENDENCIA",
        level.cast("int").alias("level"),
        "n_schools",
        "enrolment",
    )


def _by_school():
    return Window.partitionBy("CO_ENTIDADE").orderBy("NU_ANO_CENSO")


def enrolment_year_over_year(merged: DataFrame) -> DataFrame:
    """Each school-year's enrolment beside the school's previous year on record."""
    prev_year = F.lag("NU_ANO_CENSO").over(_by_school())
    prev_mat = F.lag("QT_MAT_BAS").over(_by_school())
    return merged.select(
        "CO_ENTIDADE",
        "NU_ANO_CENSO",
        "QT_MAT_BAS",
        prev_year.alias("prev_year"),
        prev_mat.alias("prev_mat"),
    ).withColumn("change", (F.col("QT_MAT_BAS").cast("bigint") - F.col("prev_mat")).try_cast("int"))


def municipal_enrolment(merged: DataFrame) -> DataFrame:
    """Sum of enrolment per (year, municipality); 0 when every value is null."""
    return (
        merged.filter(F.col("CO_MUNICIPIO").isNotNull())
        .groupBy("NU_ANO_CENSO", "CO_MUNICIPIO")
        .agg(F.coalesce(F.sum("QT_MAT_BAS"), F.lit(0)).cast("bigint").alias("enrolment"))
    )


def top_municipalities_by_enrolment(merged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` municipalities with most enrolment per year (ties: smaller code).

    Ranking runs on the per-(year, municipality) totals, at most one row per
    municipality per year.
    """
    totals = municipal_enrolment(merged)
    order = Window.partitionBy("NU_ANO_CENSO").orderBy(F.desc("enrolment"), F.asc("CO_MUNICIPIO"))
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "NU_ANO_CENSO", F.col("rank").cast("int"), "CO_MUNICIPIO", "enrolment"
    )


def school_lifespan(merged: DataFrame) -> DataFrame:
    """First and last year, years present and latest status of each school."""
    return (
        merged.groupBy("CO_ENTIDADE")
        .agg(
            F.min("NU_ANO_CENSO").alias("first_year"),
            F.max("NU_ANO_CENSO").alias("last_year"),
            F.count_distinct("NU_ANO_CENSO").alias("n_years"),
            F.max_by("TP_SITUACAO_FUNCIONAMENTO", "NU_ANO_CENSO").alias("last_status"),
        )
        .withColumn("gaps", F.col("n_years") < F.col("last_year") - F.col("first_year") + 1)
    )


def _with_neighbours(merged: DataFrame) -> DataFrame:
    return merged.select(
        "CO_ENTIDADE",
        "NU_ANO_CENSO",
        "TP_SITUACAO_FUNCIONAMENTO",
        F.lag("NU_ANO_CENSO").over(_by_school()).alias("_prev_year"),
        F.lead("NU_ANO_CENSO").over(_by_school()).alias("_next_year"),
        F.lag("TP_SITUACAO_FUNCIONAMENTO").over(_by_school()).alias("_prev_status"),
    )


def new_and_closed_schools(merged: DataFrame) -> DataFrame:
    """Per year Y with Y-1 present: schools, new codes, vanished codes, closed rows."""
    rows = _with_neighbours(merged)
    year = F.col("NU_ANO_CENSO")
    per_year = rows.groupBy("NU_ANO_CENSO").agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.count_if(F.col("_prev_year").isNull() | (F.col("_prev_year") != year - 1)).alias("n_new"),
        F.count_if(F.col("TP_SITUACAO_FUNCIONAMENTO") == CLOSED).alias("n_closed"),
    )
    # A row of year Y-1 whose school has no row in Y counts as gone in Y.
    gone = (
        rows.filter(F.col("_next_year").isNull() | (F.col("_next_year") != year + 1))
        .groupBy((year + 1).alias("NU_ANO_CENSO"))
        .agg(F.count(F.lit(1)).alias("n_gone"))
    )
    present = per_year.select((F.col("NU_ANO_CENSO") + 1).alias("NU_ANO_CENSO"))
    return (
        per_year.join(present, "NU_ANO_CENSO", "left_semi")
        .join(gone, "NU_ANO_CENSO", "left")
        .select(
            F.col("NU_ANO_CENSO").cast("int"),
            "n_schools",
            "n_new",
            F.coalesce("n_gone", F.lit(0)).cast("bigint").alias("n_gone"),
            "n_closed",
        )
    )


def status_transitions(merged: DataFrame) -> DataFrame:
    """Schools per (year, status in Y-1, status in Y), for schools in both years."""
    rows = _with_neighbours(merged)
    return (
        rows.filter(F.col("_prev_year") == F.col("NU_ANO_CENSO") - 1)
        .groupBy(
            "NU_ANO_CENSO",
            F.col("_prev_status").alias("from_status"),
            F.col("TP_SITUACAO_FUNCIONAMENTO").alias("to_status"),
        )
        .agg(F.count(F.lit(1)).alias("n_schools"))
    )


def pupils_per_teacher(merged: DataFrame) -> DataFrame:
    """Pupils per teacher per (year, municipality) over active schools with both counts."""
    kept = merged.filter(
        (F.col("TP_SITUACAO_FUNCIONAMENTO") == ACTIVE)
        & F.col("CO_MUNICIPIO").isNotNull()
        & F.col("QT_MAT_BAS").isNotNull()
        & F.col("QT_DOC_BAS").isNotNull()
    )
    return (
        kept.groupBy("NU_ANO_CENSO", "CO_MUNICIPIO")
        .agg(
            F.count(F.lit(1)).alias("n_schools"),
            F.sum("QT_MAT_BAS").cast("bigint").alias("pupils"),
            F.sum("QT_DOC_BAS").cast("bigint").alias("teachers"),
        )
        .withColumn("ratio", _ratio(F.col("pupils"), F.col("teachers")))
    )


def internet_access_share(merged: DataFrame) -> DataFrame:
    """Share of active schools with internet per (year, state), among those reporting."""
    return (
        merged.filter(F.col("TP_SITUACAO_FUNCIONAMENTO") == ACTIVE)
        .groupBy("NU_ANO_CENSO", "SG_UF")
        .agg(
            F.count(F.lit(1)).alias("n_active"),
            F.count("IN_INTERNET").alias("n_known"),
            F.count_if(F.col("IN_INTERNET")).alias("n_with"),
        )
        .withColumn("share", _ratio(F.col("n_with"), F.col("n_known")))
    )


def rural_urban_share(merged: DataFrame) -> DataFrame:
    """Urban, rural and unknown schools per (year, state) and the rural share."""
    loc = F.col("TP_LOCALIZACAO")
    return (
        merged.groupBy("NU_ANO_CENSO", "SG_UF")
        .agg(
            F.count_if(loc == 1).alias("n_urban"),
            F.count_if(loc == 2).alias("n_rural"),
            F.count_if(loc.isNull() | ~loc.isin(1, 2)).alias("n_unknown"),
        )
        .withColumn("rural_share", _ratio(F.col("n_rural"), F.col("n_urban") + F.col("n_rural")))
    )


def enrolment_quantiles(merged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of active schools' enrolment per (year, state).

    ``percentile_approx`` keeps a bounded sketch per group; rank error is at
    most n / ``accuracy``.
    """
    kept = merged.filter(
        (F.col("TP_SITUACAO_FUNCIONAMENTO") == ACTIVE)
        & F.col("SG_UF").isNotNull()
        & F.col("QT_MAT_BAS").isNotNull()
    )
    q = F.percentile_approx("QT_MAT_BAS", [0.5, 0.9, 0.99], accuracy)
    return (
        kept.groupBy("NU_ANO_CENSO", "SG_UF")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "NU_ANO_CENSO",
            "SG_UF",
            "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def enrolment_rank_within_state(merged: DataFrame) -> DataFrame:
    """Dense rank and percentile position of each active school's enrolment in its state.

    Ranks are computed on the histogram of distinct (year, state, enrolment)
    values, never by sorting a whole state in one task, then joined back.
    """
    kept = merged.filter(
        (F.col("TP_SITUACAO_FUNCIONAMENTO") == ACTIVE)
        & F.col("SG_UF").isNotNull()
        & F.col("QT_MAT_BAS").isNotNull()
    ).select("NU_ANO_CENSO", "SG_UF", "CO_ENTIDADE", "QT_MAT_BAS")
    kept = materialize(kept, "ranked")  # read twice
    group = ["NU_ANO_CENSO", "SG_UF"]
    hist = kept.groupBy(*group, "QT_MAT_BAS").agg(F.count(F.lit(1)).alias("_k"))
    desc = Window.partitionBy(*group).orderBy(F.desc("QT_MAT_BAS"))
    above = Window.partitionBy(*group).orderBy(F.desc("QT_MAT_BAS")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group)
    ranks = hist.select(
        *group,
        "QT_MAT_BAS",
        F.dense_rank().over(desc).cast("int").alias("dense_rank"),
        (F.coalesce(F.sum("_k").over(above), F.lit(0)) + 1).alias("_rank"),
        F.sum("_k").over(whole).alias("_n"),
    ).select(
        *group,
        "QT_MAT_BAS",
        "dense_rank",
        F.when(F.col("_n") > 1, (F.col("_rank") - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0)).alias("pct"),
    )
    return kept.join(materialize(ranks, "sides"), [*group, "QT_MAT_BAS"]).select(
        "NU_ANO_CENSO", "SG_UF", "CO_ENTIDADE", "QT_MAT_BAS", "dense_rank", "pct"
    )


def municipality_year_matrix(merged: DataFrame, municipalities: DataFrame, years=range(2015, 2026)) -> DataFrame:
    """One row per known municipality, one school-count column per census year."""
    years = list(years)
    counts = (
        merged.filter(F.col("CO_MUNICIPIO").isNotNull())
        .groupBy("CO_MUNICIPIO")
        .pivot("NU_ANO_CENSO", years)
        .agg(F.count(F.lit(1)))
    )
    base = municipalities.select("CO_MUNICIPIO", "NO_MUNICIPIO", "SG_UF")
    joined = base.join(counts, "CO_MUNICIPIO", "left")
    return joined.select(
        "CO_MUNICIPIO",
        "NO_MUNICIPIO",
        "SG_UF",
        *[F.coalesce(F.col(str(y)), F.lit(0)).cast("bigint").alias(f"y{y}") for y in years],
    )


def normalized_name(col="NO_ENTIDADE"):
    """Trimmed, blank-collapsed, upper-cased name; accents kept."""
    return normalize_blanks_upper(col)


def school_name_changes(merged: DataFrame) -> DataFrame:
    """Schools whose normalised name differs from their previous year on record."""
    named = merged.select(
        "CO_ENTIDADE",
        "NU_ANO_CENSO",
        normalized_name().alias("name"),
    )
    with_prev = named.select(
        "*",
        F.lag("NU_ANO_CENSO").over(_by_school()).alias("previous_year"),
        F.lag("name").over(_by_school()).alias("previous_name"),
    )
    return with_prev.filter(
        F.col("name").isNotNull() & F.col("previous_name").isNotNull() & (F.col("name") != F.col("previous_name"))
    ).select("CO_ENTIDADE", "NU_ANO_CENSO", "previous_year", "previous_name", "name")


def missing_coordinates(current: DataFrame) -> DataFrame:
    """Schools lacking a coordinate per (year, state) and their share."""
    missing = F.col("NU_LATITUDE").isNull() | F.col("NU_LONGITUDE").isNull()
    return (
        current.groupBy("NU_ANO_CENSO", "SG_UF")
        .agg(F.count(F.lit(1)).alias("n_schools"), F.count_if(missing).alias("n_missing"))
        .withColumn("share_missing", _ratio(F.col("n_missing"), F.col("n_schools")))
    )


def accent_insensitive_search(current: DataFrame, word: str = "INTEGRACAO") -> DataFrame:
    """Rows whose name contains ``word`` once accents and case are removed from both."""
    folded = F.upper(strip_accents("NO_ENTIDADE"))
    target = F.upper(strip_accents(F.lit(word)))
    return current.filter(F.coalesce(F.contains(folded, target), F.lit(False))).select(
        "NU_ANO_CENSO", "CO_ENTIDADE", "NO_ENTIDADE"
    )
