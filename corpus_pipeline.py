"""A pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with the columns it was given; the last one adds token ids.  Stages are
written to shared storage one by one, so a later failure repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontamination, lines, neardup, quality_rules
from tessera.plans.workspace import materialize
from tessera.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.apply_rules(docs).where(F.size("quality.failed") == 0).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus; those with no other line go."""
    out = lines.deduplicate_lines(docs)
    return out.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    extra = neardup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = decontamination.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids per document, with whether they decode to its text."""
    rank_file = bpe.default_rank_file()
    both = bpe.round_trip(docs.select("doc_id", "text"), rank_file)
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", intact.alias("intact"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_contaminated),
    ("byte_pair_encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage reads what the one before wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
