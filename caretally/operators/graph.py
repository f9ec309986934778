"""Connected components of an id graph, by min-label propagation.

Ids are linked through shared attributes.  Links are built as stars: every
id holding an attribute value is linked to the smallest id holding it, never
to every other holder, so a value shared by millions of ids yields millions
of links, not trillions.  Components are then found by label propagation
with pointer jumping:

1. each id takes the smallest label among itself and its neighbours;
2. each id then takes the label of its label (jumping along the chain);

until no label changes.  Every label is an id of the same component and never
grows, so at the fixed point each component carries its smallest id.

After the first round, only ids whose label has just changed tell their neighbours,
and only labels that have a smaller label themselves are looked up.  Once a component
has mostly settled, its hub and its smallest id are in neither, so the rows that
share them are not brought together in one task.  Each round's labels are written
to the cluster's checkpoint folder, so lineage stays short and a lost executor
recomputes one round, not all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.sources.store import stored


def star_links(nodes_attrs: DataFrame, node: str, attr: Column) -> DataFrame:
    """Links ``(src, dst)`` from each holder of an attribute value to its smallest holder."""
    held = (nodes_attrs.select(F.col(node).alias("src"), attr.alias("__a"))
            .where(F.col("src").isNotNull() & F.col("__a").isNotNull()).distinct())
    smallest = held.groupBy("__a").agg(F.min("src").alias("dst"))
    return (held.join(smallest, "__a").select("src", "dst")
            .where(F.col("src") != F.col("dst")))


def connected_components(nodes: DataFrame, links: list[DataFrame]) -> DataFrame:
    """``(node, label)`` with ``label`` the smallest node of each component.

    ``nodes`` has one column ``node``; each link frame has ``src, dst``.
    """
    edges = reduce(DataFrame.unionByName, links) if links else None
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct()
    if edges is None:
        return labels
    both = stored(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
                  .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
                  .distinct())
    # At first every id is its own label, so the smallest neighbour needs no lookup.
    offers = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("offer"))
    while True:
        step = stored(labels.join(offers, "node", "left").select(
            "node", F.col("label").alias("old"),
            F.least("label", F.coalesce("offer", "label")).alias("label")))
        held = step.select(F.col("label").alias("node")).distinct()
        smaller = (step.where(F.col("label") < F.col("node")).join(held, "node", "left_semi")
                   .select(F.col("node").alias("label"), F.col("label").alias("hop")))
        jumped = stored(step.join(smaller, "label", "left").select(
            "node", "old", F.coalesce("hop", "label").alias("label")))
        labels = jumped.select("node", "label")
        changed = jumped.where(F.col("label") != F.col("old")).select(
            F.col("node").alias("b"), "label")
        if changed.isEmpty():
            return labels
        offers = (both.join(changed, "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("offer")))
