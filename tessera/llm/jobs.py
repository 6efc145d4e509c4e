"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Tables are Parquet: ``documents`` (``doc_id``, ``text``), ``benchmark``
(``item_id``, ``text``), ``labels`` (``doc_id``, ``quality``) and
``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).  Results carry the
ids and digests of what the operators return, so that two runs can be compared
without their texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bpe,
    chat,
    decontamination,
    divergence,
    language_model,
    lines,
    neardup,
    pii,
    quality_model,
    quality_rules,
    records,
    repeats,
    resampling,
)
from tessera.plans.workspace import job_dir, materialize
from tessera.sources.tables import read_table


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts by kind and the spans found."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents")).select("doc_id", "pii")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = ("email", "ip", "card", "phone")
    of_kind = lambda kind: F.filter("pii", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter("pii", lambda s: s["kind"].isin(*kinds))
    scores = F.transform("pii", lambda s: s["score"]).alias("scores")
    return found.select("doc_id", *counts, _sha256(listed(base)).alias("base_sha256"), listed(F.col("pii")).alias("spans"), scores)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, how much of them is such text, and the items they may reword."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.contamination(docs, benchmark, near=True)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
        "near_items",
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that stand, exactly or nearly, earlier in the corpus."""
    return lines.deduplicate_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def training_chats(rows: DataFrame) -> DataFrame:
    """Rows of ``conv_id, turn, role, text`` as training strings with a loss mask, read back from the rendered form."""
    out = chat.render(chat.fold_events(chat.events_from_rows(rows))).select("conv_id", "segments")
    out = out.withColumns({"string": chat.training_string(F.col("segments")), "loss": chat.loss_text(F.col("segments"))})
    out = out.withColumn("turns", chat.parse(F.col("string")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(turns).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _sha256(F.col("loss")).alias("loss_sha256"),
        F.length("string").cast("long").alias("formatted_chars"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score per document, learned from the labelled documents outside the held-out fifth."""
    rows = materialize(quality_model.with_features(read_table(spark, tables_dir, "documents")), "quality_model")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit(rows.where(~held_out).join(labels, "doc_id"))
    said = (F.col("score") >= quality_model.THRESHOLD).cast("int").alias("predicted")
    return quality_model.score(rows, model).select("doc_id", held_out.alias("held_out"), "score", said)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable each document's words are from their neighbours, by a network trained on all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return language_model.score(docs, *language_model.fit(docs))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    rank_file = bpe.default_rank_file()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, rank_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return neardup.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics of each document and the rules it breaks."""
    judged = quality_rules.apply_rules(read_table(spark, tables_dir, "documents")).select("doc_id", "quality.*")
    base_failed = F.arrays_overlap("failed", F.array(F.lit("word_count"), F.lit("repetition")))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, base_failed.alias("base_failed"), (F.size("failed") == 0).alias("kept"), "failed")


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records and report what the files hold, in document order."""
    folder = job_dir(spark, "records")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = records.write_records(read_table(spark, tables_dir, "documents"), folder, tokenizer_file)
    return records.with_start(records.read_records(spark, folder, index), index).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twentieth of the documents drawn for being worded like the benchmark, with every document's weight."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resampling.resample(docs, benchmark)


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each one."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that stand anywhere else."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))
