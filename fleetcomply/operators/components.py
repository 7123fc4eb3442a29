"""Connected components of a graph given as an edge table.

Every round takes the smallest label among each node's neighbours and then follows
labels one step further (pointer jumping), so the number of rounds grows with the
logarithm of the longest chain. Each round's labels are written as a table in a shared
folder: the lineage stays one round long, a lost executor costs a re-read, and both
sides of the edge join come straight from a shuffle, so adaptive execution can split a
node that has a large share of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcomply.session import materialize


def connected_components(edges: DataFrame, work: str) -> DataFrame:
    """(node, component) for every node that has an edge; component is its smallest node.

    ``edges`` has two columns of one type, in either direction; loops, repeated edges and
    null ends are allowed (null ends are ignored). ``work`` is a new shared folder. The
    loop ends when no label changes.
    """
    a, b = edges.columns[:2]
    ways = F.array(F.struct(F.col(a).alias("src"), F.col(b).alias("dst")),
                   F.struct(F.col(b).alias("src"), F.col(a).alias("dst")))
    both = materialize(edges.where(F.col(a) != F.col(b)).select(F.inline(ways)).distinct(), f"{work}/edges")
    labels = materialize(
        both.groupBy(F.col("src").alias("node"))
        .agg(F.least(F.min("dst"), F.first("src")).alias("component")), f"{work}/labels-0")
    turn = 0
    while True:
        turn += 1
        offers = (both.join(labels, both["src"] == labels["node"])
                  .groupBy(F.col("dst").alias("node")).agg(F.min("component").alias("offer")))
        hooked = materialize(
            labels.join(offers, "node")
            .select("node", F.col("component").alias("before"),
                    F.least("component", "offer").alias("component")), f"{work}/hooked-{turn}")
        parents = hooked.select(F.col("node").alias("component"),
                                F.col("component").alias("parent"))
        labels = materialize(
            hooked.join(parents, "component")
            .select("node", "before", F.least("component", "parent").alias("component")),
            f"{work}/labels-{turn}")
        if labels.where("component != before").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
