"""Jobs on school files as the publisher ships them: full width, cut lines, line breaks in fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dictionary import check_against_dictionary, describe_columns
from tessera.operators.parse import LINE_KEYS, parse_all_columns, parse_lines, quarantine_lines
from tessera.operators.recovery import recovered_schools
from tessera.operators.releases import latest_release_per_year
from tessera.plans.census import CURRENT_TABLE, QUARANTINE_TABLE, load_current_census
from tessera.plans.workspace import materialize
from tessera.sinks.tables import publish_table
from tessera.sources.layout import SCHOOL_FIELD_NAMES
from tessera.sources.multiline import read_records
from tessera.sources.tables import read_table

MEMBER_QUARANTINE_TABLE = "census_member_quarantine"
RECORD_QUARANTINE_TABLE = "census_record_quarantine"
RECOVERED_TABLE = "census_recovered"


def parse_member_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the full-width files with every column their headers name; bad lines get their own table."""
    lines, releases = read_table(spark, tables_dir, "member_lines"), read_table(spark, tables_dir, "census_releases")
    publish_table(quarantine_lines(lines, releases), MEMBER_QUARANTINE_TABLE)
    return parse_all_columns(lines, releases)


def recover_cut_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the schools that only lines cut short hold, beside the census; all other bad lines stay in quarantine."""
    lines, releases = read_table(spark, tables_dir, "school_lines"), read_table(spark, tables_dir, "census_releases")
    found = materialize(recovered_schools(lines, releases), "recovered")
    rest = quarantine_lines(lines, releases).join(found.select(*LINE_KEYS), LINE_KEYS, "left_anti")
    publish_table(rest, QUARANTINE_TABLE)
    return publish_table(found.select(*SCHOOL_FIELD_NAMES, "release_id"), RECOVERED_TABLE)


def parse_record_files(folder: str, releases: DataFrame) -> DataFrame:
    """Typed rows of the files under ``folder/archive=<name>/chunk=<number>``, whose fields may hold line breaks.

    One row per record with as many fields as its file's header: ``archive, chunk,
    record_no, first_line`` and the school columns.  Records with another number of
    fields, invalid bytes or a quote that never closes are published as a table of
    their own.
    """
    spark = releases.sparkSession
    records = materialize(read_records(spark, folder), "records").withColumnRenamed("record_no", "line_no")
    records = records.withColumns({"member": F.lit(""), "chunk": F.col("chunk").cast("int"), "archive": F.col("archive").cast("string")})
    ended = records.where("ended")
    endless = records.where("not ended").select(
        *LINE_KEYS, F.lit(None).cast("int").alias("n_fields"), F.lit(None).cast("int").alias("n_expected"),
        F.lit(None).cast("string").alias("line_text"), F.lit("open quote").alias("reason"),
    )
    bad = quarantine_lines(ended, releases, dedupe=False).select(*endless.columns).union(endless)
    publish_table(bad.drop("member").withColumnRenamed("line_no", "record_no"), RECORD_QUARANTINE_TABLE)
    return parse_lines(ended, releases, dedupe=False, carry=("first_line",)).withColumnRenamed("line_no", "record_no")


def check_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the full-width files against their archives' dictionaries.

    The latest year's descriptions become comments on the columns of the published
    census table, which is built first where there is none.
    """
    lines, releases, archives = (read_table(spark, tables_dir, name) for name in ("member_lines", "census_releases", "archive_blobs"))
    checked = materialize(check_against_dictionary(lines, releases, archives), "dictionary")
    described = checked.where("description is not null").join(latest_release_per_year(releases), "archive")
    newest = described.agg(F.max("census_year").alias("census_year"))
    rows = described.join(newest, "census_year").select("column_name", "description").collect()
    if not spark.catalog.tableExists(CURRENT_TABLE):
        load_current_census(spark, tables_dir)
    describe_columns(spark, CURRENT_TABLE, dict(map(tuple, rows)))
    return checked
