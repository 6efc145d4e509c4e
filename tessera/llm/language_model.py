"""Pseudo-likelihood of texts under a network that predicts each word from both sides.

The network reads the three words before and after a masked one and gives a
distribution over word classes: the corpus's most frequent words, and hashed
groups for all others.  Every task trains a copy on its own texts, from the same
start, and the copies are averaged by the words they have seen.  A word's
probability is that of its class times the word's share of the class, taken from
the counts of all words of the corpus.  A document's score is the sum of its
words' conditional log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textbytes import map_batches, packed, slices, span_hashes, words
from tessera.plans.workspace import materialize

FREQUENT = 128
GROUPS = 128
CLASSES = FREQUENT + GROUPS
REACH = 3
WIDTH = 16
BATCH = 2048
BLOCK = 256
RATE = 0.1
#: What is added to each word's count; a word the corpus lacks has only that.
UNSEEN = 0.5


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: all words, A-Z read as a-z, and where each text's begin."""
    data, bounds = packed(texts)
    starts, ends, first = words(data, bounds)
    return span_hashes(data, starts, ends, fold_case=True), first


class Vocabulary(NamedTuple):
    """The sorted hashes of the ``frequent`` words, the ``counts (word, n)`` of all, and the smoothed size of each group."""

    frequent: np.ndarray
    counts: DataFrame
    sizes: np.ndarray


class Network(NamedTuple):
    """``inputs`` has a row for each class on either side and a last one, of zeros, for no word.

    The last column of ``outputs`` is the bias.  Logits stay small as weights are clipped.
    """

    inputs: np.ndarray
    outputs: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray) -> Network:
        rng = np.random.default_rng(1)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        inputs = np.vstack([draw(2 * CLASSES, WIDTH), np.zeros((1, WIDTH), np.float32)])
        return cls(inputs, np.column_stack([draw(CLASSES, WIDTH), np.log((counts + 1) / (counts + 1).sum()).astype(np.float32)]))

    def hidden(self, context: np.ndarray) -> np.ndarray:
        """Each word's inner values, and a one for the bias."""
        sums = self.inputs.take(context[0], axis=0)
        for row in context[1:]:
            sums += self.inputs.take(row, axis=0)
        out = np.ones((len(sums), WIDTH + 1), np.float32)
        np.tanh(sums, out=out[:, :-1])
        return out

    def powers(self, hidden: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """``(words, powers, totals)``: the exponentials of the logits and their sums, for ``BLOCK`` words at a time.

        So few stay in the processor's cache.  The next block overwrites ``powers``.
        """
        across, room = np.ascontiguousarray(self.outputs.T), np.empty((BLOCK, CLASSES), np.float32)
        for i in range(0, len(hidden), BLOCK):
            part = slice(i, min(i + BLOCK, len(hidden)))
            powers = np.dot(hidden[part], across, out=room[: part.stop - i])
            np.exp(powers, out=powers)
            yield part, powers, powers.sum(axis=1)

    def train(self, squares: Network, context: np.ndarray, target: np.ndarray) -> None:
        """One gradient step in place; ``squares`` gathers squared gradients, which scale each weight's step."""
        hidden = self.hidden(context)
        back, outputs = np.empty_like(hidden), np.zeros_like(self.outputs)
        for part, error, total in self.powers(hidden):
            error /= total[:, None]
            error[np.arange(len(error)), target[part]] -= 1
            outputs += error.T @ hidden[part]
            back[part] = error @ self.outputs
        back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
        places, size = context.ravel(), len(self.inputs)
        inputs = np.column_stack([np.bincount(places, np.tile(b, len(context)), size) for b in back.T]).astype(np.float32)
        inputs[-1] = 0
        for weights, square, slope in zip(self, squares, (inputs, outputs), strict=True):
            slope /= len(target)
            square += slope * slope
            weights -= RATE * slope / np.sqrt(square + 1e-10)
            np.clip(weights, -20, 4, out=weights)

    def log_probabilities(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        hidden = self.hidden(context)
        totals = np.concatenate([total for _, _, total in self.powers(hidden)])
        return np.einsum("ij,ij->i", hidden, self.outputs[target]) - np.log(totals)


def windows(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row for each neighbour: those before a word, those after it shifted by ``CLASSES``, ``2 * CLASSES`` for none."""
    at = np.arange(len(classes)) + REACH * (1 + np.repeat(np.arange(len(first) - 1), np.diff(first)))
    padded = np.full(len(classes) + REACH * (len(first) + 1), 2 * CLASSES)
    columns = []
    for side, offsets in ((0, range(-REACH, 0)), (CLASSES, range(1, REACH + 1))):
        padded[at] = classes + side
        columns += [padded[at + o] for o in offsets]
    return np.stack(columns)


def classify(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """A class for each word; ``frequent`` holds sorted hashes."""
    if not len(frequent):
        return (hashes % np.uint64(GROUPS)).astype(np.int64) + FREQUENT
    place = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[place] == hashes, place, (hashes % np.uint64(GROUPS)).astype(np.int64) + FREQUENT)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each hashed word stands in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.unique(word_hashes(b.column("text"))[0], return_counts=True) for b in slices(batches, "text", 8_000_000)]
        if found:
            distinct, which = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([n for _, n in found]), len(distinct)).astype(np.int64)
            for i in range(0, len(distinct), 100_000):
                part = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(distinct[part].view(np.int64)), pa.array(counts[part])], names=["word", "n"])

    return map_batches(docs.select("text"), run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame) -> tuple[Vocabulary, Network]:
    """``(vocabulary, network)`` learned from every text of ``docs``."""
    counts = materialize(count_words(docs), "language_model")
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = np.sort(np.array([r.word for r in top], np.int64).view(np.uint64))
    known = {r.word: r.n for r in top}
    totals = np.zeros(CLASSES)
    totals[: len(frequent)] = [known[w] for w in frequent.view(np.int64).tolist()]
    group, sizes = F.pmod(F.col("word"), F.lit(GROUPS)), np.full(GROUPS, UNSEEN)
    others = counts.where(~F.col("word").isin(list(known))).groupBy(group.alias("g"))
    for r in others.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect():
        totals[FREQUENT + r.g] = r.n
        sizes[r.g] += r.n + UNSEEN * r.distinct

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network.start(totals), 0
        squares = Network(*map(np.zeros_like, network))
        for batch in slices(batches, "text"):
            hashes, first = word_hashes(batch.column("text"))
            target = classify(hashes, frequent)
            context = windows(target, first)
            order = np.random.default_rng(len(target)).permutation(len(target))
            for i in range(0, len(target), BATCH):
                network.train(squares, context[:, order[i : i + BATCH]], target[order[i : i + BATCH]])
            seen += len(target)
        if seen:
            weights = np.concatenate([w.ravel() for w in network]).astype(float) * seen
            columns = [np.arange(len(weights)), weights, np.full(len(weights), seen)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "weight", "seen"])

    copies = map_batches(docs.select("text"), run, "place long, weight double, seen long")
    merged = copies.groupBy("place").agg((F.sum("weight") / F.sum("seen")).alias("w")).orderBy("place").collect()
    network = Network.start(totals)
    if merged:
        cuts = np.cumsum([w.size for w in network])[:-1]
        parts = np.split(np.array([r.w for r in merged], np.float32), cuts)
        network = Network(*(p.reshape(w.shape) for p, w in zip(parts, network, strict=True)))
    return Vocabulary(frequent, counts, sizes), network


def score_classes(docs: DataFrame, frequent: np.ndarray, network: Network) -> DataFrame:
    """``slice, doc_id, n_words, classes, uses, words``: each text's log-probability of its words' classes.

    ``uses`` tells the text's words outside ``frequent`` by their places in the
    list ``words`` of its slice, which the slice's first row holds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text", 8_000_000)):
            hashes, first = word_hashes(batch.column("text"))
            target = classify(hashes, frequent)
            context, logs = windows(target, first), np.zeros(len(target) + 1)
            for i in range(0, len(target), BATCH):
                logs[i + 1 : i + 1 + BATCH] = network.log_probabilities(context[:, i : i + BATCH], target[i : i + BATCH])
            sums = np.cumsum(logs)
            grouped = target >= FREQUENT
            words, places = np.unique(hashes[grouped], return_inverse=True)
            ends = 4 * np.concatenate([[0], np.cumsum(grouped)])[first]
            data = places.astype(np.int32).tobytes()
            uses = [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            columns = [
                pa.array(np.full(batch.num_rows, task + number)),
                batch.column("doc_id").cast(pa.int64()),
                pa.array(np.diff(first)),
                pa.array(sums[first[1:]] - sums[first[:-1]]),
                pa.array(uses, pa.binary()),
                pa.array([words.view(np.int64)] + [None] * (batch.num_rows - 1), pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["slice", "doc_id", "n_words", "classes", "uses", "words"])

    schema = "slice long, doc_id long, n_words long, classes double, uses binary, words array<long>"
    return map_batches(docs.select("doc_id", "text"), run, schema)


def score(docs: DataFrame, vocabulary: Vocabulary, network: Network) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` for each row of ``docs``.

    A null or empty text has no words, a likelihood of 0 and no mean.  Counts are
    looked up once for each distinct word of a slice of texts, so a word that
    stands in every text is no burden to one task.
    """
    scored = materialize(score_classes(docs, vocabulary.frequent, network), "language_model")
    asked = scored.where("words is not null").select(F.col("slice").alias("of"), F.posexplode("words").alias("place", "word"))
    found = asked.join(vocabulary.counts, "word", "left").select("of", "place", "word", F.coalesce("n", F.lit(0)).alias("n"))
    sizes = np.log(vocabulary.sizes)

    def add_shares(texts: pa.Table, counts: pa.Table) -> pa.Table:
        """A word's share of its group, added to the classes of one slice's texts."""
        place, word, n = (counts.column(c).to_numpy() for c in ("place", "word", "n"))
        shares = np.zeros(len(place))
        shares[place] = np.log(n + UNSEEN) - sizes[word % GROUPS]
        uses = texts.column("uses").to_pylist()
        sums = np.concatenate([[0], np.cumsum(shares[np.frombuffer(b"".join(uses), np.int32)])])
        ends = np.cumsum([0] + [len(u) // 4 for u in uses])
        n_words = texts.column("n_words").to_numpy()
        total = texts.column("classes").to_numpy() + sums[ends[1:]] - sums[ends[:-1]]
        mean = pa.array(total / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table([texts.column("doc_id"), pa.array(n_words), pa.array(total), mean], names=names)

    names = ["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"]
    schema = "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double"
    return scored.drop("words").groupBy("slice").cogroup(found.groupBy("of")).applyInArrow(add_shares, schema)
