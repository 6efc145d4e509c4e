"""Held-out accuracy of the quality classifier and of the masked language model."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import language_model, quality_model


def test_quality_on_held_out_rows(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    rows = quality_model.with_features(read("documents")).join(read("labels").select("doc_id", "quality"), "doc_id").cache()
    own = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_model.fit(rows.where(~own), "quality")
    scored = quality_model.score(rows, model).join(rows.select("doc_id", "quality", own.alias("own")), "doc_id").where("own")
    hits = {(r.quality, r.said): r["count"] for r in scored.groupBy("quality", (F.col("score") >= 0.3).cast("int").alias("said")).count().collect()}
    for quality in (0, 1):
        assert hits[quality, quality] / (hits[quality, quality] + hits.get((quality, 1 - quality), 0)) > 0.95, hits


def test_quality_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 1), (None, "a b " * 50000, 1)], "doc_id long, text string, length int")
    rows = quality_model.with_features(docs)
    for label in (None, 1):
        model = quality_model.fit(rows.withColumn("label", F.lit(label).cast("int")))
        assert [r.score for r in quality_model.score(rows, model).collect()] == [0.5] * 3
        assert quality_model.score(rows.limit(0), model).count() == 0


def test_language_model_prefers_order(spark):
    """Texts made up for the test follow a grammar, so shuffled words must score lower."""
    rng = random.Random(1)
    groups = [[f"{k}{i}" for i in range(12)] for k in "abcdefgh"]
    text = lambda: " ".join(rng.choice(groups[i % 8]) for i in range(rng.randrange(100, 300)))
    train = spark.createDataFrame([(i, text()) for i in range(2000)], "doc_id long, text string").repartition(2)
    frequent, network = language_model.fit(train)
    pairs = [text() for _ in range(50)]
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in pairs]
    rows = [(i, t) for i, t in enumerate(pairs + mixed)] + [(200, None), (201, " ")]
    got = {r.doc_id: r for r in language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), frequent, network).collect()}
    assert all(got[i].log_likelihood > got[i + 50].log_likelihood for i in range(50))
    assert all(got[i].n_words == len(pairs[i].split()) for i in range(50))
    assert all((got[i].n_words, got[i].log_likelihood, got[i].mean_log_likelihood) == (0, 0, None) for i in (200, 201))
    assert sum(got[i].mean_log_likelihood for i in range(50)) / 50 > -4.0


def test_language_model_tells_words_of_a_group_apart(spark):
    """Words made up for the test: 400 common ones, more than there are classes, 400 rare ones and one the corpus lacks."""
    rng = random.Random(2)
    common, rare = [f"c{i}" for i in range(400)], [f"r{i}" for i in range(400)]
    texts = [" ".join(rng.choices(common, k=100)) for _ in range(800)] + [" ".join(rare)]
    vocabulary, network = language_model.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2))
    words = [*common, *rare, "nonsense"]
    rows = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    got = {r.doc_id: r.log_likelihood for r in language_model.score(rows, vocabulary, network).collect()}
    assert min(got[i] for i in range(400)) > max(got[i] for i in range(400, 800)) + 2
    assert sum(math.exp(got[i]) for i in range(800)) == pytest.approx(1, abs=0.02)
    mean = sum(got[i] for i in range(400, 800)) / 400
    assert got[800] < mean - 0.5


def test_language_model_without_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score(empty, *language_model.fit(empty)).count() == 0


def test_language_model_steps_stay_in_cache():
    """A training step follows the gradient and never holds the probabilities of all its words at once."""
    rng = np.random.default_rng(3)
    classes = rng.integers(0, language_model.CLASSES, language_model.BATCH)
    context = language_model.windows(classes, np.array([0, 700, len(classes)]))
    network = language_model.Network.start(np.bincount(classes, minlength=language_model.CLASSES))
    squares = language_model.Network(*map(np.zeros_like, network))
    before = network.log_probabilities(context, classes).mean()
    tracemalloc.start()
    network.train(squares, context, classes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * language_model.BATCH * language_model.CLASSES
    assert network.log_probabilities(context, classes).mean() > before
