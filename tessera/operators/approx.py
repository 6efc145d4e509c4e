"""Approximate and sampled answers with stated error bounds.

* distinct schools per group with HyperLogLog++ (``approx_count_distinct``);
* frequent values with Misra-Gries summaries computed per partition in one
  pass with bounded memory, then merged by a small aggregation;
* a repeatable stratified sample decided by a seeded hash of the row key;
* a per-municipality enrolment trend fitted with plain aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.analytics import municipal_enrolment
from tessera.plans.workspace import materialize
from tessera.shipping import ship_by_value

ship_by_value(__name__)


def distinct_schools_by_state(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null school codes per (year, state); nulls group as null."""
    return parsed.groupBy("NU_ANO_CENSO", "SG_UF").agg(
        F.approx_count_distinct("CO_ENTIDADE", rsd).alias("n_schools_est")
    )


def _misra_gries(column: str, k: int):
    """Per-partition Misra-Gries summary over Arrow batches: at most ``k`` counters.

    Each counter under-counts its value by at most n_partition / (k + 1).
    Emits ``(value, count, n)`` rows; the last row carries the partition's
    row count ``n`` with a null value.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict = {}
        n = 0
        for batch in batches:
            values = batch.column(column)
            n += len(values)
            for item in pc.value_counts(values).to_pylist():
                counters[item["values"]] = counters.get(item["values"], 0) + item["counts"]
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {v: c - cut for v, c in counters.items() if c > cut}
        keys = list(counters)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys + [None], type=pa.int64()),
                pa.array([counters[v] for v in keys] + [0], type=pa.int64()),
                pa.array([0] * len(keys) + [n], type=pa.int64()),
            ],
            names=["value", "count", "n"],
        )

    return summarize


def frequent_values(df: DataFrame, column: str, threshold: float = 0.01, k: int = 4999) -> DataFrame:
    """Values of ``column`` holding at least ``threshold`` of the non-null rows.

    One pass over ``df``: every partition keeps ``k`` counters, so the merged
    estimate is at most n / (k + 1) below the truth.  A value is reported when
    its estimate reaches ``threshold - 1/(k+1)``; ``share_est`` is the estimate
    over n.  With the defaults the error is below 0.02 percentage points.
    """
    values = df.select(F.col(column).cast("bigint").alias(column)).filter(F.col(column).isNotNull())
    summary = values.mapInArrow(_misra_gries(column, k), "value bigint, count bigint, n bigint").cache()
    total = summary.agg(F.sum("n")).first()[0] or 0
    merged = summary.filter(F.col("value").isNotNull()).groupBy("value").agg(F.sum("count").alias("est"))
    if total == 0:
        return merged.limit(0).select(F.col("value").alias(column), F.lit(0.0).alias("share_est"))
    floor = (threshold - 1.0 / (k + 1)) * total
    return merged.filter(F.col("est") >= F.lit(floor)).select(
        F.col("value").alias(column), (F.col("est") / F.lit(float(total))).alias("share_est")
    )


def uniform_hash(seed: int, *cols) -> F.Column:
    """A repeatable pseudo-random number in [0, 1) from a seed and key columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2**63))


def stratified_sample(
    df: DataFrame,
    stratum: str,
    fraction: float,
    seed: int,
    key=("NU_ANO_CENSO", "CO_ENTIDADE"),
) -> DataFrame:
    """Keep each row with probability ``fraction`` within each stratum, repeatably.

    A stratum whose draw keeps nothing keeps its single lowest-draw row instead.
    The per-stratum minimum is one small aggregation joined back, so no
    stratum is ever sorted or collected in one task.
    """
    u = uniform_hash(seed, *key)
    draw = F.struct(u.alias("u"), *[F.col(c) for c in key])
    drawn = df.withColumn("_draw", draw)
    lowest = drawn.groupBy(stratum).agg(F.min("_draw").alias("_lowest"))
    lowest = materialize(lowest.withColumnRenamed(stratum, "_stratum"), "sides")
    joined = drawn.join(lowest, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    kept = joined.filter((F.col("_draw.u") < F.lit(fraction)) | (F.col("_draw") == F.col("_lowest")))
    return kept.select(*df.columns)


def enrolment_forecast(merged: DataFrame) -> DataFrame:
    """Next year's enrolment per municipality from a least-squares yearly trend.

    Totals per (municipality, year) feed sums of x, y, xy and x squared per
    municipality; the fitted line is evaluated one year after the last year
    on record.  Years in which no school reports enrolment are left out.  A
    municipality with one year keeps that year's total.
    """
    reported = merged.filter(F.col("QT_MAT_BAS").isNotNull())
    totals = municipal_enrolment(reported).withColumn("x", F.col("NU_ANO_CENSO").cast("double"))
    fit = totals.groupBy("CO_MUNICIPIO").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.max("NU_ANO_CENSO").alias("last_year"),
        F.max_by("enrolment", "NU_ANO_CENSO").alias("last_enrolment"),
        F.sum("x").alias("sx"),
        F.sum(F.col("enrolment").cast("double")).alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("enrolment")).alias("sxy"),
    )
    n = F.col("n_years").cast("double")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / n
    next_year = F.col("last_year") + 1
    forecast = F.greatest(F.lit(0.0), intercept + slope * next_year.cast("double"))
    return fit.select(
        "CO_MUNICIPIO",
        "n_years",
        "last_year",
        "last_enrolment",
        F.round(slope, 3).alias("trend_per_year"),
        next_year.cast("int").alias("forecast_year"),
        F.round(forecast).cast("bigint").alias("forecast_enrolment"),
    )
