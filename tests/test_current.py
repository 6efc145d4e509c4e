"""Current census, merged history and analytics against plain-Python and DuckDB versions."""

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

from helpers import normalize, spark_rows
from reference_parse import parse_folder
from tessera.operators import analytics
from tessera.operators.current import current_census, merged_history
from tessera.sources.layout import HISTORY_COLUMNS, SCHOOL_FIELD_NAMES
from tessera.sources.tables import read_table


def _latest_archives(tables):
    best = {}
    for r in pq.read_table(f"{tables}/census_releases.parquet").to_pylist():
        key = (r["published_at"], r["release_id"])
        if r["census_year"] not in best or key > best[r["census_year"]][0]:
            best[r["census_year"]] = (key, r["archive"], r["release_id"])
    return {archive: rid for _, archive, rid in best.values()}


def reference_current(tables):
    chosen = _latest_archives(tables)
    kept, _ = parse_folder(tables, archives=set(chosen))
    best = {}
    for r in kept:
        if r["NU_ANO_CENSO"] is None or r["CO_ENTIDADE"] is None:
            continue
        key = (r["NU_ANO_CENSO"], r["CO_ENTIDADE"])
        if key not in best or (r["chunk"], r["line_no"]) > (best[key]["chunk"], best[key]["line_no"]):
            best[key] = dict(r, release_id=chosen[r["archive"]])
    return list(best.values())


def reference_merged(tables):
    history = {}
    for r in pq.read_table(f"{tables}/schools.parquet").to_pylist():
        key = (r["NU_ANO_CENSO"], r["CO_ENTIDADE"])
        if key not in history or r["loaded_at"] > history[key]["loaded_at"]:
            history[key] = r
    merged = {k: dict({c: v[c] for c in HISTORY_COLUMNS}, source="history") for k, v in history.items()}
    for r in reference_current(tables):
        merged[(r["NU_ANO_CENSO"], r["CO_ENTIDADE"])] = dict({c: r[c] for c in HISTORY_COLUMNS}, source="release")
    return [r for r in merged.values() if 2015 <= r["NU_ANO_CENSO"] <= 2025]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark, data_root, tmp_path_factory):
    tables = f"{data_root}/{request.param}"
    lines, releases = read_table(spark, tables, "school_lines"), read_table(spark, tables, "census_releases")
    history = read_table(spark, tables, "schools")
    merged = merged_history(history, lines, releases)
    ref = pd.DataFrame(reference_merged(tables), columns=[*HISTORY_COLUMNS, "source"])
    ref_path = tmp_path_factory.mktemp("ref") / "merged.parquet"
    ref.astype({"IN_INTERNET": "boolean"}).to_parquet(ref_path)
    return dict(tables=tables, lines=lines, releases=releases, merged=merged, ref_path=str(ref_path))


def test_current_census_matches_reference(world):
    cols = [*SCHOOL_FIELD_NAMES, "release_id"]
    got = spark_rows(current_census(world["lines"], world["releases"]).select(*cols))
    want = normalize([tuple(r[c] for c in cols) for r in reference_current(world["tables"])])
    assert got == want


def test_merged_history_matches_reference(world):
    got = spark_rows(world["merged"].select(*HISTORY_COLUMNS, "source"))
    ref = duckdb.connect().execute(f"SELECT * FROM read_parquet('{world['ref_path']}')").fetchall()
    assert got == normalize(ref)


ANALYTICS_SQL = {
    "schools_per_municipality": (
        lambda m, spark, t: analytics.schools_per_municipality(m, read_table(spark, t, "municipalities")),
        """SELECT NU_ANO_CENSO, h.CO_MUNICIPIO, NO_MUNICIPIO, m.SG_UF, count(*),
                  count(*) FILTER (WHERE TP_SITUACAO_FUNCIONAMENTO = 1)
           FROM merged h LEFT JOIN municipalities m USING (CO_MUNICIPIO)
           WHERE h.CO_MUNICIPIO IS NOT NULL GROUP BY ALL""",
    ),
    "enrolment_by_state_dependency": (
        lambda m, spark, t: analytics.enrolment_by_state_dependency(m),
        """SELECT NU_ANO_CENSO, SG_UF, TP_DEPENDENCIA, 3, count(*), coalesce(sum(QT_MAT_BAS), 0)::BIGINT
           FROM merged WHERE SG_UF IS NOT NULL AND TP_DEPENDENCIA IS NOT NULL GROUP BY ALL
           UNION ALL
           SELECT NU_ANO_CENSO, SG_UF, NULL, 2, count(*), coalesce(sum(QT_MAT_BAS), 0)::BIGINT
           FROM merged WHERE SG_UF IS NOT NULL GROUP BY NU_ANO_CENSO, SG_UF
           UNION ALL
           SELECT NU_ANO_CENSO, NULL, NULL, 1, count(*), coalesce(sum(QT_MAT_BAS), 0)::BIGINT
           FROM merged GROUP BY NU_ANO_CENSO""",
    ),
    "top_municipalities_by_enrolment": (
        lambda m, spark, t: analytics.top_municipalities_by_enrolment(m),
        """SELECT * FROM (
             SELECT NU_ANO_CENSO, row_number() OVER (PARTITION BY NU_ANO_CENSO ORDER BY e DESC, CO_MUNICIPIO) AS r,
                    CO_MUNICIPIO, e
             FROM (SELECT NU_ANO_CENSO, CO_MUNICIPIO, coalesce(sum(QT_MAT_BAS), 0)::BIGINT AS e
                   FROM merged WHERE CO_MUNICIPIO IS NOT NULL GROUP BY ALL)) WHERE r <= 10""",
    ),
    "school_lifespan": (
        lambda m, spark, t: analytics.school_lifespan(m),
        """SELECT CO_ENTIDADE, min(NU_ANO_CENSO), max(NU_ANO_CENSO), count(DISTINCT NU_ANO_CENSO),
                  arg_max(TP_SITUACAO_FUNCIONAMENTO, NU_ANO_CENSO),
                  count(DISTINCT NU_ANO_CENSO) < max(NU_ANO_CENSO) - min(NU_ANO_CENSO) + 1
           FROM merged GROUP BY CO_ENTIDADE""",
    ),
    "new_and_closed_schools": (
        lambda m, spark, t: analytics.new_and_closed_schools(m),
        """SELECT y.NU_ANO_CENSO, count(*),
                  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM merged p WHERE p.CO_ENTIDADE = y.CO_ENTIDADE
                                                     AND p.NU_ANO_CENSO = y.NU_ANO_CENSO - 1)),
                  (SELECT count(*) FROM merged p WHERE p.NU_ANO_CENSO = y.NU_ANO_CENSO - 1 AND NOT EXISTS
                     (SELECT 1 FROM merged q WHERE q.CO_ENTIDADE = p.CO_ENTIDADE AND q.NU_ANO_CENSO = y.NU_ANO_CENSO)),
                  count(*) FILTER (WHERE TP_SITUACAO_FUNCIONAMENTO = 3)
           FROM merged y WHERE y.NU_ANO_CENSO - 1 IN (SELECT NU_ANO_CENSO FROM merged)
           GROUP BY y.NU_ANO_CENSO""",
    ),
    "status_transitions": (
        lambda m, spark, t: analytics.status_transitions(m),
        """SELECT y.NU_ANO_CENSO, p.TP_SITUACAO_FUNCIONAMENTO, y.TP_SITUACAO_FUNCIONAMENTO, count(*)
           FROM merged y JOIN merged p ON p.CO_ENTIDADE = y.CO_ENTIDADE AND p.NU_ANO_CENSO = y.NU_ANO_CENSO - 1
           GROUP BY ALL""",
    ),
    "rural_urban_share_by_state": (
        lambda m, spark, t: analytics.rural_urban_share(m),
        """SELECT NU_ANO_CENSO, SG_UF, count(*) FILTER (WHERE TP_LOCALIZACAO = 1),
                  count(*) FILTER (WHERE TP_LOCALIZACAO = 2),
                  count(*) FILTER (WHERE TP_LOCALIZACAO IS NULL OR TP_LOCALIZACAO NOT IN (1, 2)),
                  CASE WHEN count(*) FILTER (WHERE TP_LOCALIZACAO IN (1, 2)) > 0 THEN
                    (count(*) FILTER (WHERE TP_LOCALIZACAO = 2))::DOUBLE
                    / count(*) FILTER (WHERE TP_LOCALIZACAO IN (1, 2)) END
           FROM merged GROUP BY ALL""",
    ),
    "enrolment_rank_within_state": (
        lambda m, spark, t: analytics.enrolment_rank_within_state(m),
        """SELECT NU_ANO_CENSO, SG_UF, CO_ENTIDADE, QT_MAT_BAS,
                  dense_rank() OVER w,
                  CASE WHEN count(*) OVER (PARTITION BY NU_ANO_CENSO, SG_UF) > 1 THEN
                    (rank() OVER w - 1)::DOUBLE / (count(*) OVER (PARTITION BY NU_ANO_CENSO, SG_UF) - 1) ELSE 0 END
           FROM merged WHERE TP_SITUACAO_FUNCIONAMENTO = 1 AND SG_UF IS NOT NULL AND QT_MAT_BAS IS NOT NULL
           WINDOW w AS (PARTITION BY NU_ANO_CENSO, SG_UF ORDER BY QT_MAT_BAS DESC)""",
    ),
    "enrolment_year_over_year": (
        lambda m, spark, t: analytics.enrolment_year_over_year(m),
        """SELECT CO_ENTIDADE, NU_ANO_CENSO, QT_MAT_BAS, lag(NU_ANO_CENSO) OVER w, lag(QT_MAT_BAS) OVER w,
                  QT_MAT_BAS - lag(QT_MAT_BAS) OVER w
           FROM merged WINDOW w AS (PARTITION BY CO_ENTIDADE ORDER BY NU_ANO_CENSO)""",
    ),
}


@pytest.mark.parametrize("name", sorted(ANALYTICS_SQL))
def test_analytics_match_sql(world, spark, name):
    build, sql = ANALYTICS_SQL[name]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW merged AS SELECT * FROM read_parquet('{world['ref_path']}')")
    con.execute(f"CREATE VIEW municipalities AS SELECT * FROM read_parquet('{world['tables']}/municipalities.parquet')")
    want = normalize(con.execute(sql).fetchall())
    got = spark_rows(build(world["merged"], spark, world["tables"]))
    assert got == want
