"""Linking similar items through an inverted list of the keys they share.

Each key's items are first compared with the list's hub, the first in a given
order, never all with all.  Links found that way join items into components, and a
list whose items all lie in one component is done, which settles large groups
of near copies at once.  Lists that still hold several components are taken up
again with sixty-four times as many hubs, until every pair that shares a key has
been compared or is known to be connected.

Items travel with a parity sketch: a row of bits in which every element of the
item's set flips one.  Elements that two sets share cancel out, so two sketches
never differ in more bits than their sets in elements.  Most pairs that are not
similar are told apart by that while lists are joined, and no similar pair is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.plans.workspace import materialize

FIRST_HUBS = 1
MORE_HUBS = 64


def may_be_similar(a: Column, b: Column, words: int, percent: int) -> Column:
    """Whether two sketches, structs of set size ``n`` and ``words`` longs of ``bits``, allow a Jaccard similarity of ``percent``."""
    differ = sum((F.bit_count(F.get(a["bits"], i).bitwiseXOR(F.get(b["bits"], i))) for i in range(words)), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (a["n"] + b["n"])


def link_through_keys(
    postings: DataFrame, likely: Callable[[Column, Column], Column], confirm: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``(node, component)`` for the items of ``postings (key, item, order, sketch)`` that are linked with another.

    Items of low ``order``, those likely to resemble many others, become hubs.
    ``likely`` says of two sketches whether their items can be similar.
    ``confirm`` gets distinct pairs ``(a, b)`` with ``a < b`` and keeps those
    that are similar.  The component of an item is the smallest item reachable
    through confirmed pairs.
    """
    hubs, links, components = FIRST_HUBS, None, None
    members = postings.select("key", "item", "order", "sketch", F.col("item").alias("component"))
    while True:
        by_item = Window.partitionBy("key").orderBy("order", "item")
        placed = members.withColumn("place", F.row_number().over(by_item)).withColumn("after", F.lead("item").over(by_item))
        ranked = materialize(placed.where("place > 1 or after is not null").drop("after"), "candidates")
        chosen = ranked.where(F.col("place") <= hubs).select(
            F.col("key").alias("hub_key"), F.col("item").alias("hub"), F.col("place").alias("at"),
            F.col("component").alias("own"), F.col("sketch").alias("hub_sketch"),
        )
        apart = (F.col("at") < F.col("place")) & (F.col("own") != F.col("component"))
        pairs = (
            ranked.join(chosen, (F.col("key") == F.col("hub_key")) & apart & likely(F.col("sketch"), F.col("hub_sketch")))
            .select(F.least("hub", "item").alias("a"), F.greatest("hub", "item").alias("b"))
            .distinct()
        )
        found = materialize(confirm(materialize(pairs, "pairs")).select("a", "b"), "links")
        links = found if links is None else links.union(found)
        components = connected_components(links)
        rest = ranked.where(F.col("place") > hubs).select("key", "item", "order", "sketch")
        if rest.isEmpty():
            return components
        known = rest.join(components, rest["item"] == components["node"], "left").select(
            "key", "item", "order", "sketch", F.coalesce("component", "item").alias("component")
        )
        open_keys = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        members = materialize(known.join(open_keys.where("low != high").select("key"), "key", "left_semi"), "candidates")
        if members.isEmpty():
            return components
        hubs *= MORE_HUBS
