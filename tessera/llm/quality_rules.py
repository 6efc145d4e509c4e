"""Quality rules: a table of thresholds compiled into one Spark projection.

Every statistic is a column expression over the text, and a row of the table
names a statistic with the range in which a text passes.  Adding a rule means
adding a row.  Nothing is shuffled and no user function runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent words of running English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in a is that for with as on by this are "
    "der die und den von zu das mit sich des auf für ist im "
    "de la le et les des en un du une que est pour qui dans "
    "el y los se del las por con para una al lo como más"
).split()


class Rule(NamedTuple):
    """A text passes when ``low <= statistic <= high``."""

    name: str
    statistic: str
    low: float
    high: float


RULES = (
    Rule("word_count", "n_words", 50, float("inf")),
    Rule("repetition", "repeat_word_ratio", 0, 0.5),
    Rule("word_length", "mean_word_length", 2, 14),
    Rule("symbols", "symbol_ratio", 0, 0.15),
    Rule("words_with_letters", "letter_word_ratio", 0.7, 1),
    Rule("stop_words", "n_stop_words", 2, float("inf")),
    Rule("capitals", "capital_ratio", 0, 0.5),
    Rule("repeated_lines", "dup_line_ratio", 0, 0.5),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often and deep the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def repeat_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are sorted by a 64-bit hash, which makes equal ones neighbours, so
    the cost is that of a sort, however much repeats.
    """

    def repeated(windows: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(windows, i)["h"] == F.get(windows, j)["h"], F.lit(False))
        return F.filter(windows, lambda _, i: same(i, i - 1) | same(i, i + 1))

    def covered(at: Column) -> Column:
        """Each window adds the words before the next one starts, three at most."""
        new_words = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(new_words, F.lit(0).cast("long"), lambda total, n: total + n)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")
        ),
    )
    positions = bind(F.sort_array(windows), lambda s: F.sort_array(F.transform(repeated(s), lambda x: x["i"])))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(bind(positions, covered))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole == 0, F.lit(0.0)).otherwise(part / whole)


def statistics(text: Column) -> Column:
    """A struct of counts and ratios of one text; null counts as an empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bind(
        split_words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeat_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.rlike(r"\p{L}"))).alias("n_letter_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        ),
    )
    line_counts = bind(
        lines,
        lambda x: F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
        ),
    )
    marks = F.struct(
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[A-Z]")).alias("n_capitals"),
    )
    return bind(
        F.struct(counts.alias("c"), line_counts.alias("l"), marks.alias("m")),
        lambda s: F.struct(
            *(s["c"][name].alias(name) for name in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")),
            s["l"]["n_dup_lines"].alias("n_dup_lines"),
            s["m"]["n_symbols"].alias("n_symbols"),
            _ratio(s["c"]["n_repeat_words"], s["c"]["n_words"]).alias("repeat_word_ratio"),
            _ratio(s["c"]["word_chars"], s["c"]["n_words"]).alias("mean_word_length"),
            _ratio(s["m"]["n_symbols"], s["c"]["word_chars"]).alias("symbol_ratio"),
            _ratio(s["c"]["n_letter_words"], s["c"]["n_words"]).alias("letter_word_ratio"),
            _ratio(s["m"]["n_capitals"], s["c"]["word_chars"]).alias("capital_ratio"),
            _ratio(s["l"]["n_dup_lines"], s["l"]["n_lines"]).alias("dup_line_ratio"),
        ),
    )


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Add ``quality``: the text's statistics and ``failed``, the names of the rules it breaks.

    One output row per input row, whatever the ids; a null or empty text has no
    words and breaks the rules that ask for some.  A column already named
    ``quality`` is replaced.
    """

    def verdict(s: Column) -> Column:
        broken = (F.when(~s[r.statistic].between(r.low, r.high), F.lit(r.name)) for r in rules)
        return s.withField("failed", F.array_compact(F.array(*broken)))

    return docs.withColumn("quality", bind(statistics(F.col(text)), verdict))
