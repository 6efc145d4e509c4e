"""Keeping the latest row per key in one aggregation.

``max_by`` over a struct of the payload runs as a partial aggregation on the
map side, so only one row per key and partition crosses the shuffle; keys
spread evenly even when one value of a coarser column (a state, a release)
holds most rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple, columns kept in place.

    ``columns`` names those to keep, at least one of them no key; the others never reach the shuffle.
    """
    columns = df.columns if columns is None else columns
    payload = [c for c in columns if c not in keys]
    reduced = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_row"))
    return reduced.select(*[F.col(c) if c in keys else F.col(f"_row.{c}") for c in columns])
