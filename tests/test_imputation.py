"""Predicted location codes: held-out accuracy and which rows get one."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.current import merged_history
from tessera.operators.imputation import fit_location_model, location_features, predict_location
from tessera.plans.census import impute_location_type
from tessera.sources.tables import read_table


def test_held_out_accuracy_beats_the_commonest_code(spark, sf001):
    rows = merged_history(*(read_table(spark, sf001, t) for t in ("schools", "school_lines", "census_releases"))).cache()
    keys = ["NU_ANO_CENSO", "CO_ENTIDADE"]
    # Schools with a code ending in 0 are unknown in every other year too.
    held_out = (F.crc32(F.concat_ws(":", *keys).cast("binary")) % 5 == 0) | (F.col("CO_ENTIDADE") % 10 == 0)
    hidden = rows.withColumn("TP_LOCALIZACAO", F.when(~held_out, F.col("TP_LOCALIZACAO")))
    features = location_features(hidden)
    found = predict_location(features.where("rural is null"), fit_location_model(features))
    told = rows.where(held_out & F.col("TP_LOCALIZACAO").isNotNull()).select(*keys, F.col("TP_LOCALIZACAO").alias("truth"))
    judged = found.join(told, keys).collect()
    right = sum(r.truth == r.TP_LOCALIZACAO for r in judged) / len(judged)
    commonest = max(sum(r.truth == code for r in judged) for code in (1, 2)) / len(judged)
    assert len(judged) == told.count() > 500
    assert right > commonest + 0.1
    missing = {(r[0], r[1]) for r in rows.where("TP_LOCALIZACAO is null").select(*keys).collect()}
    imputed = impute_location_type(spark, sf001).collect()
    assert {(r.NU_ANO_CENSO, r.CO_ENTIDADE) for r in imputed} == missing
    assert len(imputed) == len(missing)
    assert all(r.TP_LOCALIZACAO in (1, 2) and 0.5 <= r.probability <= 1 for r in imputed)
