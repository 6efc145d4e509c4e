"""Benchmark passages in training documents, by a positional inverted index.

Documents are tokenized once and the positions of every word that the benchmark
uses are stored as postings.  Each benchmark window is looked up by its rarest
words: their posting lists, shifted by the word's offset in the item, must meet
at one place of a document.  Such an alignment of an item with a document is
then compared word by word, which gives the exact phrase matches.  Documents
that hold an item's rarest words close together, in any order, are proximity
matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.quality_rules import bind
from tessera.plans.workspace import materialize

WINDOW_WORDS = 13
ANCHORS = 2
NEAR_WORDS = 50
NEAR_TERMS = 6
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def split_terms(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; none for a null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _alignment_hits(item: Column, doc: Column, shift: Column, size: int) -> Column:
    """Spans ``(start, end)`` of document words where whole windows of the item stand."""

    def spans(broken: Column) -> Column:
        """``broken``: item positions that differ, with one before the item and one after it."""
        gaps = F.transform(
            F.sequence(F.lit(1), F.size(broken) - 1),
            lambda i: F.struct(
                (F.get(broken, i - 1) + 1 + shift).alias("start"), (F.get(broken, i) + shift).alias("end")
            ),
        )
        return F.filter(gaps, lambda g: g["end"] - g["start"] >= F.least(F.lit(size), F.size(item)))

    differs = F.filter(
        F.sequence(F.lit(0), F.size(item) - 1),
        lambda i: ~F.coalesce(F.get(item, i) == F.get(doc, i + shift), F.lit(False)),
    )
    return bind(F.concat(F.array(F.lit(-1)), differs, F.array(F.size(item))), spans)


def _covered(spans: Column) -> Column:
    """How many positions lie in one of the spans."""
    step = lambda state, s: F.struct(
        (state["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], state["end"]))).alias("n"),
        F.greatest(s["end"], state["end"]).alias("end"),
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.sort_array(spans), start, step, lambda state: state["n"].cast("long"))


class TermIndex:
    """Postings of the benchmark's words in the documents, stored as a table."""

    def __init__(self, docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS):
        """``docs``: ``doc_id, text``; ``items``: ``item_id, text``.  Rows sharing an id are taken as texts of one."""
        self.docs, self.window = docs.select("doc_id", "text"), window
        terms = items.select("item_id", split_terms(F.col("text")).alias("item")).where("size(item) > 0").distinct()
        self.items = materialize(terms.select("item_id", F.xxhash64("item").alias("version"), "item"), "terms")
        self.places = self.items.select("item_id", "version", F.size("item").alias("n"), F.posexplode("item").alias("at", "term"))
        vocabulary = materialize(self.places.select("term").distinct(), "terms")
        tokenized = self.docs.select("doc_id", split_terms(F.col("text")).alias("words"))
        self.postings = materialize(
            tokenized.select("doc_id", F.posexplode("words").alias("pos", "term")).join(vocabulary, "term"), "postings"
        )
        self.counts = materialize(self.postings.groupBy("term").agg(F.count("*").alias("n_corpus")), "terms")

    def anchors(self) -> DataFrame:
        """``item_id, version, at, term``: the rarest words of every window, the first of equally rare ones."""
        ranked = self.places.join(self.counts, "term", "left").fillna(0, "n_corpus")
        starts = F.sequence(F.greatest(F.col("at") - (self.window - 1), F.lit(0)), F.least(F.col("at"), F.greatest(F.col("n") - self.window, F.lit(0))))
        order = Window.partitionBy("item_id", "version", "first").orderBy("n_corpus", "at")
        windows = ranked.withColumn("first", F.explode(starts)).withColumn("rank", F.row_number().over(order))
        return materialize(windows.where(F.col("rank") <= ANCHORS).select("item_id", "version", "first", "at", "term"), "terms")

    def phrases(self) -> DataFrame:
        """``doc_id, item_id, spans``: where whole windows of an item stand in a document."""
        anchors = self.anchors()
        lists = self.postings.join(anchors.select("item_id", "version", "at", "term").distinct(), "term")
        aligned = lists.groupBy("doc_id", "item_id", "version", (F.col("pos") - F.col("at")).alias("shift")).agg(
            F.collect_set("at").alias("met")
        )
        asked = anchors.groupBy("item_id", "version", "first").agg(F.sort_array(F.collect_set("at")).alias("ats"))
        asked = asked.groupBy("item_id", "version").agg(F.collect_set("ats").alias("asked"))
        whole = lambda ats: F.size(F.array_except(ats, F.col("met"))) == 0
        meeting = aligned.join(asked, ["item_id", "version"]).where(F.exists("asked", whole))
        found = materialize(meeting.select("doc_id", "item_id", "version", "shift"), "terms")
        wanted = found.select("doc_id").distinct()
        words = self.docs.join(wanted, "doc_id", "left_semi").select("doc_id", split_terms(F.col("text")).alias("words"))
        compared = found.join(self.items, ["item_id", "version"]).groupBy("doc_id").agg(
            F.collect_list(F.struct("item_id", "item", "shift")).alias("alignments")
        )
        hits = words.join(compared, "doc_id").select(
            "doc_id",
            F.explode(
                F.transform(
                    "alignments",
                    lambda a: F.struct(
                        a["item_id"].alias("item_id"),
                        _alignment_hits(a["item"], F.col("words"), a["shift"], self.window).alias("spans"),
                    ),
                )
            ).alias("hit"),
        )
        return hits.select("doc_id", "hit.item_id", "hit.spans").where("size(spans) > 0")

    def near(self, words: int = NEAR_WORDS, terms: int = NEAR_TERMS) -> DataFrame:
        """``doc_id, item_id``: the item's rarest ``terms`` words all stand within ``words`` words of the document.

        Items of fewer distinct words are matched by all they have.  Places are
        gathered in stretches of twice that length, which begin at every
        ``words``, so that each span of ``words`` lies whole in one of them.
        """
        distinct = self.places.select("item_id", "version", "term").distinct().join(self.counts, "term", "left").fillna(0, "n_corpus")
        item = Window.partitionBy("item_id", "version")
        ranked = distinct.withColumn("rank", F.row_number().over(item.orderBy("n_corpus", "term")))
        rare = ranked.where(F.col("rank") <= terms).withColumn("asked", F.count("*").over(item))
        rare = materialize(rare.select("item_id", "version", "term", "rank", "asked"), "terms")
        block = F.floor(F.col("pos") / words)
        stretches = self.postings.join(rare, "term").withColumn("stretch", F.explode(F.array(block - 1, block)))
        met = stretches.groupBy("doc_id", "item_id", "version", "asked", "stretch").agg(F.collect_set(F.struct("pos", "rank")).alias("met"))
        ranks = lambda places: F.size(F.array_distinct(F.transform(places, lambda p: p["rank"])))
        span = lambda first: F.filter("met", lambda p: (p["pos"] >= first["pos"]) & (p["pos"] < first["pos"] + words))
        close = met.where(ranks(F.col("met")) == F.col("asked")).where(F.exists("met", lambda first: ranks(span(first)) == F.col("asked")))
        return close.select("doc_id", "item_id").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, near: bool = False) -> DataFrame:
    """``doc_id, n_words, n_hit, items, contaminated`` for each row of ``docs``.

    ``n_hit`` counts document words inside any window of any item, ``items`` are
    the items found, sorted as strings.  A document is contaminated when a
    twentieth of its words or more are hit.  A null or empty text has no words;
    rows that share an id share their hits; a row without an id has none.  With
    ``near`` there is also ``near_items``: the items whose rarest words stand
    close together in the document, as they do in a reworded passage.
    """
    index = TermIndex(docs, benchmark)
    listed = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
    hits = index.phrases().groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"), listed.alias("items"))
    hits = hits.select("doc_id", _covered(F.col("spans")).alias("n_hit"), "items")
    if near:
        hits = hits.join(index.near().groupBy("doc_id").agg(listed.alias("near_items")), "doc_id", "full")
    hits = materialize(hits, "hits")
    sizes = docs.select("doc_id", F.size(split_terms(F.col("text"))).cast("long").alias("n_words"))
    joined = sizes.join(hits, "doc_id", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
    found = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    return joined.select(
        "doc_id", "n_words", "n_hit", found("items"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        *([found("near_items")] if near else []),
    )
