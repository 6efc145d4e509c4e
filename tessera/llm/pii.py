"""Personal data found by patterns, validators and context, in Spark expressions.

A regular expression proposes spans of a kind; a validator confirms them (octet
range, Luhn, digit count, the mod-97 rule of bank account numbers); words just
before a span raise or lower its score.  Patterns use possessive repeats and
start only where a match can begin, so a long run of digits or letters is read
once.  Positions are code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.quality_rules import bind


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.ascii(d) - 48)
    kept = F.transform(values, lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d))
    return F.aggregate(kept, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number, first four characters last and letters as 10 to 35, leaves 1 modulo 97."""
    turned = F.concat(F.substring(account, 5, 100), F.substring(account, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, v: (F.when(v > 9, rest * 100).otherwise(rest * 10) + v) % 97
    return F.aggregate(F.transform(F.split(turned, ""), value), F.lit(0), step) == 1


class Kind(NamedTuple):
    """What to look for, what confirms a match, and words that make it likelier."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.9,
        r"mail|contact|write|schreib|écri|correo",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: F.forall(
            F.split(m, r"\."), lambda part: part.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$")
        ),
        0.6,
        r"ip|address|server|host|login",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+",
        lambda m: bind(_digits(m), lambda d: F.length(d).between(14, 19) & luhn_valid(d)),
        0.7,
        r"card|visa|credit|karte|carte|tarjeta|pay",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(10, 15),
        0.7,
        r"phone|call|tel|mobile|fax|llam",
    ),
    Kind(
        "account",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
        lambda m: mod97_valid(F.replace(m, F.lit(" "), F.lit(""))),
        0.8,
        r"iban|account|konto|compte|cuenta|bank",
    ),
)
CONTEXT_CHARS = 40
_BLOCK = 256


def running_totals(sizes: Column) -> Column:
    """Sums of all values before and including each; blocks keep the cost low in long arrays."""

    def within(values: Column) -> Column:
        add = lambda sums, n: F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + n))
        return F.aggregate(values, F.array().cast("array<int>"), add)

    def joined(blocks: Column) -> Column:
        ends = within(F.transform(blocks, lambda b: F.try_element_at(b, F.lit(-1))))
        shifted = lambda e: F.transform(
            blocks, lambda b, i: F.transform(b, lambda x: x + F.coalesce(F.get(e, i - 1), F.lit(0)))
        )
        return F.flatten(bind(ends, shifted))

    starts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda at: within(F.slice(sizes, at, F.lit(_BLOCK))))
    return F.when(F.size(sizes) == 0, F.array().cast("array<int>")).otherwise(bind(blocks, joined))


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """The confirmed spans of one kind, from the pieces between matches and the matches."""

    def located(found: Column) -> Column:
        between, matches = found["between"], found["matches"]
        steps = F.transform(matches, lambda m, i: F.length(F.get(between, i)) + F.length(m))
        spans = lambda ends: F.transform(
            matches,
            lambda m, i: F.struct(
                (F.get(ends, i) - F.length(m)).alias("start"),
                F.lit(order).alias("rank"),
                F.get(ends, i).alias("end"),
                F.lit(kind.name).alias("kind"),
                (
                    F.lit(kind.score)
                    + F.when(F.lower(F.right(F.get(between, i), F.lit(CONTEXT_CHARS))).rlike(kind.context), 0.1).otherwise(0.0)
                ).alias("score"),
                kind.valid(m).alias("valid"),
            ),
        )
        return F.filter(bind(running_totals(steps), spans), lambda s: s["valid"])

    found = F.struct(
        F.split(text, kind.pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("matches"),
    )
    return F.when(text.rlike(kind.pattern), bind(found, located))


def find_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``pii``: spans ``(start, rank, end, kind, score)`` by start, then as ``kinds`` are listed.

    One output row per input row.  A null or empty text has no spans.  Spans of
    different kinds may overlap; those of one kind do not.  A column already
    named ``pii`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = F.array(*(_spans(body, kind, i) for i, kind in enumerate(kinds)))
    spans = F.sort_array(F.flatten(F.array_compact(found)))
    return docs.withColumn("pii", F.transform(spans, lambda s: s.dropFields("valid")))
