"""Stored tables kept in parts, of which an update replaces only those that changed.

The table is a catalog view over one Parquet folder per part, such as a census year.
A fingerprint of each part's rows is kept in the view's properties.  An update
compares fingerprints, writes the parts that differ to new folders, and then replaces
the view in one statement.  So readers see the old parts or the new ones, a failed
update leaves the table as it was, and one without changes writes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.workspace import shared_root

_PROPERTY = "tessera.parts"


def fingerprints(df: DataFrame, part: Column) -> dict[str, str]:
    """A fingerprint of the rows of each part, whatever their order; rows must be distinct."""
    # Hash functions skip nulls, so which columns are null is hashed as well.
    row = [F.col(c).isNull() for c in df.columns] + [F.col(c) for c in df.columns]
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), *row)) for seed in (1, 2))
    found = df.groupBy(part.cast("string").alias("part")).agg(F.concat_ws(":", F.count("*"), *hashes).alias("print"))
    return {r["part"]: r["print"] for r in found.collect()}


def stored_parts(spark: SparkSession, name: str) -> dict[str, dict[str, str]]:
    """``{part: {"print": ..., "path": ...}}`` of the stored table; empty where there is none."""
    if not spark.catalog.tableExists(name):
        return {}
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return json.loads(properties.get(_PROPERTY, "{}"))


def update_parts(df: DataFrame, name: str, part: Column, root: str | None = None) -> DataFrame:
    """Make the stored table ``name`` hold the rows of ``df``; return it.

    ``part`` is a number or code without nulls that has few values, as each is a folder
    and an entry in the catalog.  Folders of replaced parts stay for readers that hold them.
    """
    spark = df.sparkSession
    root = (root or f"{shared_root(spark)}/tessera/tables").rstrip("/")
    stored, wanted = stored_parts(spark, name), fingerprints(df, part)
    if stored and {p: s["print"] for p, s in stored.items()} == wanted:
        return spark.table(name)
    parts = {p: stored[p] for p, print_ in wanted.items() if stored.get(p, {}).get("print") == print_}
    changed = sorted(wanted.keys() - parts.keys())
    folder = f"{root}/{name}/{uuid.uuid4().hex}"
    keyed = df.withColumn("_part", part.cast("string"))
    keyed.where(F.col("_part").isin(changed)).hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)
    parts |= {p: {"print": wanted[p], "path": f"{folder}/_part={p}"} for p in changed}
    columns = ", ".join(f"CAST(`{c}` AS {kind}) AS `{c}`" for c, kind in df.dtypes)
    empty = f"SELECT {', '.join(f'CAST(NULL AS {kind}) AS `{c}`' for c, kind in df.dtypes)} WHERE false"
    # Folder names hold no quotes: parts are years or codes, and the rest is made here.
    selects = [f"SELECT {columns} FROM parquet.`{parts[p]['path']}`" for p in sorted(parts)] or [empty]
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_PROPERTY}' = '{json.dumps(parts)}') AS {' UNION ALL '.join(selects)}"
    )
    return spark.table(name)
