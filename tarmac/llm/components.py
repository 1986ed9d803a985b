"""Connected components of a table of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import materialise


def _ordered(links: DataFrame) -> DataFrame:
    """Links between different nodes, once each, with the lesser node first."""
    ends = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return materialise(ends.where("a != b").distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each node can reach over ``links``, rows ``(a, b)``.

    Returns ``(node, component)`` for every node that has a link to another. In each round
    every node gives way to its least neighbour, or to that one's, if that is less than
    itself. Links within what has grown together are gone after that, so a dense group
    costs one look at its links, and chains shrink by more than half. Rounds are written
    to the shared folder.
    """
    links, labels = _ordered(links), None
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        near = materialise(least.select("node", F.least("node", "near").alias("near")), "nearest_nodes")
        further = near.select(F.col("node").alias("_near"), F.col("near").alias("_further"))
        to = near.join(further, F.col("near") == F.col("_near")).select(F.col("node").alias("_from"), F.col("_further").alias("_to"))
        to = materialise(to, "contracted_nodes")
        if labels is None:
            labels = to.select(F.col("_from").alias("node"), F.col("_to").alias("component"))
        else:
            moved = labels.join(to, F.col("component") == F.col("_from"), "left")
            labels = materialise(moved.select("node", F.coalesce("_to", "component").alias("component")), "component_labels")
        first = links.join(to, F.col("a") == F.col("_from")).select(F.col("_to").alias("a"), "b")
        links = _ordered(first.join(to, F.col("b") == F.col("_from")).select("a", F.col("_to").alias("b")))
    return labels
