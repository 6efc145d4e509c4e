"""Connected components against a plain-Python union-find."""

from __future__ import annotations

import random

from tessera.operators.components import connected_components
from tessera.operators.identity import connected_codes


def _components(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def _found(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_random_graph_chain_and_star(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    links += [(1000 + i, 1001 + i) for i in range(3000)]
    links += [(5000, 6000 + i) for i in range(500)]
    expected = {k: v for k, v in _components([x for x in links if x[0] != x[1]]).items()}
    assert _found(spark, links) == expected


def test_no_links_and_odd_links(spark):
    assert _found(spark, []) == {}
    assert _found(spark, [(1, 1), (None, 2), (3, 2), (2, 3), (3, 2)]) == {2: 2, 3: 2}


def test_long_chain_of_codes_is_one_cluster(spark):
    rows = [(code, f"k{key}") for code in range(2000) for key in (code, code + 1)]
    labels = connected_codes(spark.createDataFrame(rows, "CO_ENTIDADE long, key string"))
    assert labels.count() == 2000
    assert [r.label for r in labels.select("label").distinct().collect()] == [0]
