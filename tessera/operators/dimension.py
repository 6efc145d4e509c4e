"""A versioned school dimension: what was true of a school, and in which census years.

Reports join facts of a year to the version of the school that was valid in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.analytics import normalized_name

TRACKED = ("NO_ENTIDADE", "CO_MUNICIPIO", "SG_UF", "TP_DEPENDENCIA", "TP_LOCALIZACAO", "TP_SITUACAO_FUNCIONAMENTO")


def school_versions(merged: DataFrame) -> DataFrame:
    """``CO_ENTIDADE, version``, the tracked columns, ``valid_from, valid_to``; one row per version.

    ``merged`` has one row per school and year.  A row that differs from the school's
    previous one in a tracked column begins a version; a name's case and blanks, and
    years without a row, do not.  Values come from the version's latest row.  The last
    version has no ``valid_to``.
    """
    by_year = Window.partitionBy("CO_ENTIDADE").orderBy("NU_ANO_CENSO")
    tracked = F.struct(normalized_name().alias("name"), *TRACKED[1:])
    rows = merged.select("CO_ENTIDADE", "NU_ANO_CENSO", *TRACKED, tracked.alias("tracked"))
    changed = ~F.col("tracked").eqNullSafe(F.lag("tracked").over(by_year))
    rows = rows.withColumn("version", F.sum(changed.cast("int")).over(by_year).cast("int"))
    latest = F.max_by(F.struct(*TRACKED), "NU_ANO_CENSO").alias("latest")
    versions = rows.groupBy("CO_ENTIDADE", "version").agg(F.min("NU_ANO_CENSO").alias("valid_from"), latest)
    following = F.lead("valid_from").over(Window.partitionBy("CO_ENTIDADE").orderBy("version"))
    return versions.select("CO_ENTIDADE", "version", "latest.*", "valid_from", (following - 1).alias("valid_to"))
