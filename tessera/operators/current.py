"""The current census and the merged history.

*Current census*: for each census year, the lines of the release published
last, parsed and reduced to one row per (year, school), the line staged last
(largest chunk, line_no) winning.

*Merged history*: the stored history (one row per year and school, latest
load) upserted with the current census, the release's row winning.  Both the
history reduction and the upsert are one ``max_by`` aggregation over the union
of history rows and current-release lines, so the merge costs one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_by_key
from tessera.operators.parse import parse_lines
from tessera.operators.releases import latest_release_per_year
from tessera.plans.workspace import materialize
from tessera.sources.layout import HISTORY_COLUMNS, SCHOOL_FIELD_NAMES

SCHOOL_KEYS = ["NU_ANO_CENSO", "CO_ENTIDADE"]


def current_candidates(lines: DataFrame, releases: DataFrame, columns: Sequence[str] = SCHOOL_FIELD_NAMES) -> DataFrame:
    """Parsed lines of each year's latest release, keys non-null, not yet reduced.

    Columns: the field ``columns``, keys included, and ``release_id``, ``chunk``, ``line_no``.
    """
    chosen = materialize(latest_release_per_year(releases).select("archive", "release_id"), "sides")
    selected = lines.join(chosen.select("archive"), "archive", "left_semi")
    parsed = parse_lines(selected, releases, columns, dedupe=False)
    return (
        parsed.join(chosen, "archive")
        .filter(F.col("NU_ANO_CENSO").isNotNull() & F.col("CO_ENTIDADE").isNotNull())
        .select(*columns, "release_id", "chunk", "line_no")
    )


def reduce_current(candidates: DataFrame) -> DataFrame:
    """One row per (year, school): the largest (chunk, line_no); replays are identical."""
    return latest_by_key(candidates, SCHOOL_KEYS, ["chunk", "line_no"], [*SCHOOL_FIELD_NAMES, "release_id"])


def current_census(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """The current census: field columns plus ``release_id``."""
    return reduce_current(current_candidates(lines, releases))


def latest_history(history: DataFrame) -> DataFrame:
    """History reduced to one row per (year, school), from the latest load."""
    return latest_by_key(history, SCHOOL_KEYS, ["loaded_at"])


def merge_history(history: DataFrame, candidates: DataFrame, columns: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
    """Upsert current-release rows into the history; ``source`` tells which won.

    ``candidates`` are current-release lines (``current_candidates``) or an
    already reduced current census with ``chunk`` and ``line_no`` columns.
    """
    null_int = F.lit(None).cast("int")
    null_long = F.lit(None).cast("bigint")
    old = history.select(
        *columns,
        F.lit("history").alias("source"),
        F.struct(
            F.lit(0).alias("p"),
            F.col("loaded_at").alias("t"),
            null_int.alias("c"),
            null_long.alias("l"),
        ).alias("_order"),
    )
    new = candidates.select(
        *columns,
        F.lit("release").alias("source"),
        F.struct(
            F.lit(1).alias("p"),
            F.lit(None).cast("timestamp").alias("t"),
            F.col("chunk").cast("int").alias("c"),
            F.col("line_no").cast("bigint").alias("l"),
        ).alias("_order"),
    )
    return latest_by_key(old.unionByName(new), SCHOOL_KEYS, ["_order"], [*columns, "source"])


def merged_history(
    history: DataFrame, lines: DataFrame, releases: DataFrame, years=(2015, 2025), columns: Sequence[str] = HISTORY_COLUMNS
) -> DataFrame:
    """Merged history restricted to census years ``years`` (inclusive).

    Besides the keys only ``columns`` are parsed and shuffled.
    """
    columns = [c for c in HISTORY_COLUMNS if c in (*SCHOOL_KEYS, *columns)]
    merged = merge_history(history, current_candidates(lines, releases, columns), columns)
    lo, hi = years
    return merged.filter(F.col("NU_ANO_CENSO").between(lo, hi))


__all__ = [
    "SCHOOL_KEYS",
    "current_candidates",
    "current_census",
    "latest_history",
    "merge_history",
    "merged_history",
    "reduce_current",
]


# Reference SQL (DuckDB dialect): the history reduced to its latest load.
LATEST_HISTORY_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY NU_ANO_CENSO, CO_ENTIDADE ORDER BY loaded_at DESC) AS k
  FROM schools) WHERE k = 1
"""
