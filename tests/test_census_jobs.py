"""Census jobs as they are called, from a folder of tables, against DuckDB and plain Python."""

import re

import duckdb
import pytest

from helpers import normalize, spark_rows
from reference_parse import parse_folder
from test_current import _latest_archives, reference_current, world
from tessera.operators.explore import NAME_PATTERN, VIEW_COLUMNS
from tessera.plans import census

YEARS = range(2015, 2026)
ACTIVE = "TP_SITUACAO_FUNCIONAMENTO = 1"
NAME = r"upper(regexp_replace(trim(NO_ENTIDADE, ' '), '\s+', ' ', 'g'))"

MERGED_SQL = {
    "schools_per_municipality": f"""
        SELECT NU_ANO_CENSO, h.CO_MUNICIPIO, NO_MUNICIPIO, m.SG_UF, count(*), count(*) FILTER ({ACTIVE})
        FROM merged h LEFT JOIN municipalities m USING (CO_MUNICIPIO) WHERE h.CO_MUNICIPIO IS NOT NULL GROUP BY ALL""",
    "pupils_per_teacher": f"""
        SELECT NU_ANO_CENSO, CO_MUNICIPIO, count(*), sum(QT_MAT_BAS)::BIGINT, sum(QT_DOC_BAS)::BIGINT,
               sum(QT_MAT_BAS)::DOUBLE / nullif(sum(QT_DOC_BAS), 0)
        FROM merged WHERE {ACTIVE} AND CO_MUNICIPIO IS NOT NULL AND QT_MAT_BAS IS NOT NULL AND QT_DOC_BAS IS NOT NULL
        GROUP BY ALL""",
    "internet_access_share": f"""
        SELECT NU_ANO_CENSO, SG_UF, count(*), count(IN_INTERNET), count(*) FILTER (IN_INTERNET),
               (count(*) FILTER (IN_INTERNET))::DOUBLE / nullif(count(IN_INTERNET), 0)
        FROM merged WHERE {ACTIVE} GROUP BY ALL""",
    "enrolment_quantiles": f"""
        SELECT NU_ANO_CENSO, SG_UF, count(*), quantile_disc(QT_MAT_BAS, 0.5), quantile_disc(QT_MAT_BAS, 0.9), quantile_disc(QT_MAT_BAS, 0.99)
        FROM merged WHERE {ACTIVE} AND SG_UF IS NOT NULL AND QT_MAT_BAS IS NOT NULL GROUP BY ALL""",
    "municipality_year_matrix": f"""
        SELECT m.CO_MUNICIPIO, NO_MUNICIPIO, m.SG_UF, {", ".join(f"count(*) FILTER (NU_ANO_CENSO = {y})" for y in YEARS)}
        FROM municipalities m LEFT JOIN merged h USING (CO_MUNICIPIO) GROUP BY ALL""",
    "school_name_changes": f"""
        SELECT CO_ENTIDADE, NU_ANO_CENSO, y, n, name FROM (
          SELECT CO_ENTIDADE, NU_ANO_CENSO, lag(NU_ANO_CENSO) OVER w AS y, lag({NAME}) OVER w AS n, {NAME} AS name
          FROM merged WINDOW w AS (PARTITION BY CO_ENTIDADE ORDER BY NU_ANO_CENSO)) WHERE n != name""",
    # Whole numbers up to one division, so that halves are rounded as they are.
    "enrolment_forecast": """
        SELECT CO_MUNICIPIO, n, last, e, round(if(n > 1, up / den, 0), 3), last + 1,
               round(greatest(0, if(n > 1, (sy * den + up * (n * (last + 1) - sx)) / (n * den), sy)))::BIGINT
        FROM (SELECT *, n * sxy - sx * sy AS up, n * sxx - sx * sx AS den
              FROM (SELECT CO_MUNICIPIO, count(*) AS n, max(x) AS last, arg_max(e, x) AS e, sum(x)::BIGINT AS sx, sum(e)::BIGINT AS sy,
                           sum(x * x)::BIGINT AS sxx, sum(x * e)::BIGINT AS sxy
                    FROM (SELECT CO_MUNICIPIO, NU_ANO_CENSO::BIGINT AS x, sum(QT_MAT_BAS)::BIGINT AS e FROM merged
                          WHERE CO_MUNICIPIO IS NOT NULL AND QT_MAT_BAS IS NOT NULL GROUP BY ALL) GROUP BY CO_MUNICIPIO))""",
}


@pytest.mark.parametrize("name", sorted(MERGED_SQL))
def test_analyses_of_the_merged_history(world, spark, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW merged AS SELECT * FROM read_parquet('{world['ref_path']}')")
    con.execute(f"CREATE VIEW municipalities AS SELECT * FROM read_parquet('{world['tables']}/municipalities.parquet')")
    want = normalize(con.execute(MERGED_SQL[name]).fetchall())
    assert len(want) > 0
    assert spark_rows(getattr(census, name)(spark, world["tables"])) == want


def test_search_and_summary(world, spark):
    """The analyst's municipality, and the one with the most schools, whose names do match."""
    archives = {a for a in _latest_archives(world["tables"]) if str(census.CENSUS_YEAR) in a}
    rows, _ = parse_folder(world["tables"], archives=archives)
    assert {r["NU_ANO_CENSO"] for r in rows} - {None} == {census.CENSUS_YEAR}
    for municipality, pattern in ((census.MUNICIPALITY, NAME_PATTERN), (3500105, "escola.*mun")):
        own = [r for r in rows if r["CO_MUNICIPIO"] == municipality]
        found = [r for r in own if re.search(pattern, r["NO_ENTIDADE"] or "", re.IGNORECASE)]
        got = census.municipality_search(spark, world["tables"], municipality=municipality, pattern=pattern)
        assert got.columns == list(VIEW_COLUMNS)
        assert spark_rows(got) == normalize([tuple(r[c] for c in VIEW_COLUMNS) for r in found])
        (report,) = census.census_summary_report(spark, world["tables"], municipality=municipality, pattern=pattern).collect()
        assert (report.n_total, report.n_municipality, report.n_matching) == (len(rows), len(own), len(found))
        assert report.n_total_text.replace(".", "").replace(",", "") == str(len(rows))
    assert found


def test_missing_coordinates(world, spark):
    counts = {}
    for r in reference_current(world["tables"]):
        n = counts.setdefault((r["NU_ANO_CENSO"], r["SG_UF"]), [0, 0])
        n[0] += 1
        n[1] += r["NU_LATITUDE"] is None or r["NU_LONGITUDE"] is None
    want = normalize([(*k, n, m, m / n) for k, (n, m) in counts.items()])
    assert spark_rows(census.schools_missing_coordinates(spark, world["tables"])) == want
