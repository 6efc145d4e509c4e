"""Grouping school codes that denote the same school.

Codes are linked when any of their rows share a key (municipality plus a
normalised, accent-free name).  Every code of a key is linked to the key's
smallest code, never to each other, so a key shared by many codes costs as many
links as it has codes.  Clusters are the connected components of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import normalize_blanks_upper, strip_accents
from tessera.operators.components import connected_components
from tessera.plans.workspace import materialize


def identity_keys(rows: DataFrame) -> DataFrame:
    """``(CO_ENTIDADE, key)`` pairs; rows with a null municipality or name have no key."""
    name = strip_accents(normalize_blanks_upper("NO_ENTIDADE"))
    return (
        rows.filter(F.col("CO_MUNICIPIO").isNotNull() & F.col("NO_ENTIDADE").isNotNull())
        .select("CO_ENTIDADE", F.concat_ws("|", F.col("CO_MUNICIPIO").cast("string"), name).alias("key"))
        .distinct()
    )


def connected_codes(edges: DataFrame) -> DataFrame:
    """``(CO_ENTIDADE, label)`` for codes linked with another: the smallest code of the component."""
    edges = materialize(edges, "identity")
    lowest = edges.groupBy("key").agg(F.min("CO_ENTIDADE").alias("lowest"))
    found = connected_components(edges.join(lowest, "key"), "CO_ENTIDADE", "lowest")
    return found.select(F.col("node").alias("CO_ENTIDADE"), F.col("component").alias("label"))


def identity_clusters(rows: DataFrame) -> DataFrame:
    """Codes in clusters of two or more: ``CO_ENTIDADE, cluster_id, cluster_size``."""
    labels = connected_codes(identity_keys(rows))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "label")
        .filter(F.col("cluster_size") >= 2)
        .select("CO_ENTIDADE", F.col("label").alias("cluster_id"), "cluster_size")
    )
