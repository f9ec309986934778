"""Connected components against brute force: chains, hubs, loops, single ids."""

import random

import pytest

from caretally.operators.graph import connected_components


def _smallest(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


# Made-up graphs.
draw = random.Random(8)
CHAIN = [(i, i + 1) for i in range(70)]
SHUFFLED = draw.sample(range(60), 60)
GRAPHS = {
    "chain": (range(75), CHAIN),
    "shuffled chain": (range(60), list(zip(SHUFFLED[:-1], SHUFFLED[1:]))),
    "hub": (range(400), [(399, i) for i in range(1, 350)] + [(0, 1), (360, 361), (361, 360)]),
    "sparse": (range(300), [(draw.randrange(300), draw.randrange(300)) for _ in range(180)]),
    "none": (range(5), [])}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_carry_their_smallest_id(spark, name):
    nodes, edges = GRAPHS[name]
    found = connected_components(spark.createDataFrame([(n,) for n in nodes], "node int"),
                                 [spark.createDataFrame(edges, "src int, dst int")])
    assert {r["node"]: r["label"] for r in found.collect()} == _smallest(nodes, edges)
