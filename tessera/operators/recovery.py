"""Schools that are missing from the current census only because their line was cut short.

Spreadsheet and data-frame readers fill a short line up with missing values, while
the parser sets it aside.  Here such lines are bound to the first columns of their
header.  A line that ends inside an open quote is no such case: its last field, and
whatever followed it, cannot be known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.current import SCHOOL_KEYS, current_candidates
from tessera.operators.dedup import latest_by_key
from tessera.operators.parse import LINE_KEYS, classify_lines, typed_columns
from tessera.operators.releases import latest_release_per_year
from tessera.plans.workspace import materialize


def is_cut_short() -> Column:
    """Whether a classified line has fewer fields than its header and ends outside quotes."""
    return (F.col("n_fields") < F.col("n_expected")) & (F.regexp_count("text", F.lit('"')) % 2 == 0)


def recovered_schools(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """One row per (year, school) that only cut lines of the current releases hold.

    Columns are those of the current census and the line's ``member``, ``archive``,
    ``chunk`` and ``line_no``.  Of several lines of a school the one staged last
    counts; lines that lack the year or the school's code are left out.
    """
    chosen = materialize(latest_release_per_year(releases).select("archive", "release_id"), "sides")
    selected = lines.join(chosen.select("archive"), "archive", "left_semi")
    cut = classify_lines(selected, releases, dedupe=False).where(is_cut_short())
    rows = cut.join(chosen, "archive").select(*typed_columns(), "release_id", *LINE_KEYS).dropna(subset=SCHOOL_KEYS)
    known = current_candidates(lines, releases).select(*SCHOOL_KEYS)
    return latest_by_key(rows.join(known, SCHOOL_KEYS, "left_anti"), SCHOOL_KEYS, ["chunk", "line_no"])
