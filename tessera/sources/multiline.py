"""Reading delimited files whose quoted fields hold line breaks, in parallel.

A record ends at a newline outside double quotes, so where one begins depends on
all quotes before it in the file.  Spark still reads a large file in splits.  Each
task counts, for every line of a split, the quotes before it and how many lines
would begin a record if the split itself began outside quotes.  A sum over the few
splits of a file then says whether each one really did, which settles every line's
record without reading the file in order.

Nearly all records are one line and stay where they were read; only the lines of
longer records are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.workspace import materialize
from tessera.shipping import ship_by_value

_SPLIT = ["file", "block"]
_COUNTED = "n_quotes long, place long, quotes_before long, starts_before long"


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line of a split its place and what stands before it; lines come in file order."""
    split, place, quotes, starts = None, 0, 0, 0
    for batch in batches:
        keys = list(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist(), strict=True))
        own = pc.count_substring(batch.column("line"), b'"').to_numpy().astype(np.int64)
        columns = np.empty((4, len(own)), np.int64)
        edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a == b:
                continue
            if keys[a] != split:
                split, place, quotes, starts = keys[a], 0, 0, 0
            before = quotes + np.cumsum(own[a:b]) - own[a:b]
            outside = before % 2 == 0
            columns[:, a:b] = own[a:b], place + np.arange(b - a), before, starts + np.cumsum(outside) - outside
            place, quotes, starts = place + b - a, quotes + int(own[a:b].sum()), starts + int(outside.sum())
        arrays = [*batch.columns, *(pa.array(c) for c in columns)]
        names = [*batch.schema.names, "n_quotes", "place", "quotes_before", "starts_before"]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def _split_offsets(counted: DataFrame) -> DataFrame:
    """Per split: lines, records and open quotes before it, and the file's last record if that never ends."""
    outside = (F.col("quotes_before") % 2 == 0).cast("long")
    totals = counted.groupBy(*_SPLIT).agg(
        F.count("*").alias("n_lines"), F.sum("n_quotes").alias("n_quotes"), F.sum(outside).alias("n_starts")
    )
    file = Window.partitionBy("file")
    before = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    totals = totals.withColumns({"lines": sum_before("n_lines"), "inside": sum_before("n_quotes") % 2 == 1})
    totals = totals.withColumn("n_starts", F.when(F.col("inside"), F.col("n_lines") - F.col("n_starts")).otherwise(F.col("n_starts")))
    endless = F.when(F.sum("n_quotes").over(file) % 2 == 1, F.sum("n_starts").over(file))
    return totals.select(*_SPLIT, "lines", "inside", sum_before("n_starts").alias("records"), endless.alias("endless"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all files under ``folder``: ``line`` (bytes), ``record_no``, ``first_line``, ``ended``.

    Folders named ``<column>=<value>`` add their columns.  ``record_no`` and
    ``first_line`` count from 1 in each file.  A quote that is never closed leaves the
    rest of its file in one record: only its first line is returned, with ``ended``
    false.
    """
    ship_by_value(__name__)
    text = spark.read.option("lineSep", "\n").text(folder)
    keys = [c for c in text.columns if c != "value"]
    lines = text.select(
        *keys,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line"),
    )
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in lines.schema)
    counted = lines.mapInArrow(_count_quotes, f"{schema}, {_COUNTED}")
    placed = counted.join(materialize(_split_offsets(counted), "sides"), _SPLIT)

    starts = (F.col("quotes_before") % 2 == 0) != F.col("inside")
    earlier = F.when(F.col("inside"), F.col("place") - F.col("starts_before")).otherwise(F.col("starts_before"))
    placed = placed.select(
        *keys, "file", "line", "n_quotes", "endless", starts.alias("starts"),
        (F.col("lines") + F.col("place") + 1).alias("first_line"),
        (F.col("records") + earlier + starts.cast("long")).alias("record_no"),
    )
    result = [*keys, "record_no", "first_line", "line", "ended"]
    endless = F.coalesce(F.col("record_no") == F.col("endless"), F.lit(False))
    whole = F.col("starts") & ((F.col("n_quotes") % 2 == 0) | endless)
    alone = placed.where(whole).withColumn("ended", ~endless).select(*result)
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("first_line", F.col("line").cast("string").alias("line")))), lambda x: x["line"]), "\n")
    longer = placed.where(~whole & ~endless).groupBy(*keys, "file", "record_no").agg(
        F.min("first_line").alias("first_line"), joined.cast("binary").alias("line")
    )
    return alone.union(longer.withColumn("ended", F.lit(True)).select(*result))
