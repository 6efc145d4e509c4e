"""The data dictionaries that archives ship, and how well school files keep to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.delimited import split_fields, unquote
from tessera.functions.numbers import DECIMAL_COMMA_PATTERN
from tessera.functions.text import normalize_nulls
from tessera.operators.parse import classify_lines, header_layouts
from tessera.plans.workspace import materialize
from tessera.sources.archives import latest_archives, list_members, member_lines

DICTIONARY_NAME = "Dicionário de Dados"
NUMERIC = "Num"


def read_dictionaries(archives: DataFrame) -> DataFrame:
    """``archive, column_name, description, declared_type`` from each archive's latest download.

    Dictionaries are ISO-8859-1 whatever the charset of the data.  The first row of a
    repeated name counts; an archive without a readable dictionary gives no rows.
    """
    latest = latest_archives(archives)
    entries = list_members(latest).where(F.contains("member", F.lit(DICTIONARY_NAME)) & ~F.col("is_dir"))
    wanted = materialize(entries.groupBy("archive").agg(F.min("member").alias("member")), "dictionary")
    text = F.regexp_replace(F.decode("line", "ISO-8859-1"), r"\r\z", "")
    fields = member_lines(wanted, latest).select("archive", "line_no", F.transform(split_fields(text), unquote).alias("fields"))
    fields = materialize(fields, "dictionary")
    header = fields.where("line_no = 1").select("archive", F.col("fields").alias("header"))
    value = lambda name: F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)
    rows = fields.where("line_no > 1").join(header, "archive").select(
        "archive", "line_no", value("NOME").alias("column_name"), value("DESCRICAO").alias("description"), value("TIPO").alias("declared_type")
    )
    first = F.min_by(F.struct("description", "declared_type"), "line_no").alias("first")
    return rows.where("column_name != ''").groupBy("archive", "column_name").agg(first).select("archive", "column_name", "first.*")


def check_against_dictionary(lines: DataFrame, releases: DataFrame, archives: DataFrame) -> DataFrame:
    """``archive, column_name, position, description, declared_type, n_not_numeric``.

    One row per archive of ``lines`` and column that its header or its dictionary names.
    ``n_not_numeric`` counts the values of a column declared numeric that are no numbers,
    missing ones apart.  Only such values leave their line, so sound files shuffle nothing.
    """
    staged = materialize(lines.select("archive").distinct(), "dictionary")
    declared = materialize(read_dictionaries(archives.join(staged, "archive", "left_semi")), "dictionary")
    numeric = declared.where(F.col("declared_type") == NUMERIC)
    names = sorted(r["column_name"] for r in numeric.select("column_name").distinct().collect())
    listed = F.array(*(F.lit(n) for n in names)).cast("array<string>")
    # Each archive's numeric columns as places in ``names``, to which the parser binds every header.
    places = numeric.groupBy("archive").agg(F.collect_set(F.array_position(listed, F.col("column_name")).cast("int") - 1).alias("numeric"))
    kept = classify_lines(lines, releases, columns=names).where("reason is null").join(materialize(places, "dictionary"), "archive")
    value = lambda i: F.trim(normalize_nulls(unquote(F.get("fields", F.get("positions", i)))))
    wrong = F.filter("numeric", lambda i: ~F.coalesce(value(i).rlike(DECIMAL_COMMA_PATTERN), F.lit(True)))
    counts = kept.select("archive", F.explode(wrong).alias("i")).groupBy("archive", F.get(listed, F.col("i")).alias("column_name"))
    counts = counts.agg(F.count("*").alias("n"))
    heads = header_layouts(lines, releases).select("archive", F.posexplode("header").alias("at", "column_name")).where("column_name != ''")
    positions = heads.groupBy("archive", "column_name").agg((F.min("at") + 1).cast("int").alias("position"))
    keys = ["archive", "column_name"]
    return positions.join(declared, keys, "full").join(counts, keys, "left").select(
        *keys, "position", "description", "declared_type",
        F.when(F.col("declared_type") == NUMERIC, F.coalesce("n", F.lit(0).cast("long"))).alias("n_not_numeric"),
    )


def describe_columns(spark: SparkSession, table: str, descriptions: dict[str, str]) -> None:
    """Attach descriptions to those columns of a catalog table that it has."""
    columns = set(spark.table(table).columns)
    for name, text in descriptions.items():
        if name in columns:
            quoted = text.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} ALTER COLUMN `{name}` COMMENT '{quoted}'")
