"""Per-municipality CSV extracts in the publisher's dialect.

The extracts are ISO-8859-1 text with ``;`` separators, a header row, decimal
commas, booleans as 1/0 and empty fields for nulls; fields holding ``;`` or
``"`` are quoted with inner quotes doubled, so the staged-line parser reads
them back to the same rows.  Text that ISO-8859-1 cannot encode fails the job
instead of being replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATIN1_OUTSIDE = "[^\\x{0000}-\\x{00FF}]"


def _as_text(col: str, data_type: str) -> Column:
    c = F.col(col)
    if data_type == "double":
        return F.replace(c.cast("string"), F.lit("."), F.lit(","))
    if data_type == "boolean":
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if data_type == "string":
        return F.when(
            c.rlike(LATIN1_OUTSIDE),
            F.raise_error(F.concat(F.lit(f"{col} holds text outside ISO-8859-1: "), c)),
        ).otherwise(c)
    return c.cast("string")


def publisher_text(df: DataFrame, columns) -> DataFrame:
    """``columns`` of ``df`` as text in the publisher's conventions."""
    types = dict(df.dtypes)
    return df.select(*[_as_text(c, types[c]).alias(c) for c in columns])


def write_extracts(df: DataFrame, path: str, by: str, columns) -> DataFrame:
    """Replace ``path`` with one folder of ISO-8859-1 CSV per value of ``by``.

    Rows are rebalanced by ``by`` so small groups land in one file while a
    hot group is split over several files, each with its own header.
    Returns ``(by, n_rows)`` for the rows written.
    """
    text = publisher_text(df, columns).withColumn("_group", F.col(by))
    (
        text.hint("rebalance", "_group")
        .write.mode("overwrite")
        .partitionBy("_group")
        .option("sep", ";")
        .option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(path)
    )
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"))
