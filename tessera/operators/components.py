"""Connected components of a graph given as links between ids.

Each pass points every node of a neighbourhood at its smallest member, first
among larger neighbours and then among smaller ones.  Chains halve from pass to
pass, so the number of passes grows with the logarithm of a component's
diameter and there is no limit on it.  A pass is aggregations and joins only:
a neighbourhood is never gathered in one row, and only link counts and a
checksum reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.workspace import materialize


def _to_larger(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour, or at the node."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them; every link has ``u > v``."""
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every id in ``links``: the smallest id reachable from it.

    Links may repeat, run either way or join an id with itself; null ends are
    ignored.  Ids with no link to another id do not appear.
    """
    current = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & F.expr("u > v"))
        .distinct(),
        "components",
    )
    seen = _fingerprint(current)
    while seen[0]:
        current = materialize(_to_smaller(_to_larger(current)), "components")
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("v").alias("node")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
