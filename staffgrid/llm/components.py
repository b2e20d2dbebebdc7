"""Connected components of a link table, by joins and minimums.

Each round relinks every node to smaller ones until each component is a star
around its smallest node. Rounds grow with the logarithm of the longest chain.
Neighbours are only ever reduced to a minimum, so a hub is no larger a group
than any other node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.llm.shared import stored


def smallest_peers(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("node").alias("of")).agg(F.min("peer").alias("best"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (node, peer) that isn't its component's smallest."""
    ordered = links.where("node != peer").select(F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("peer"))
    links = stored(ordered.distinct(), "links")
    state = None
    while True:
        best = smallest_peers(links)
        # Nodes above a peer move to that peer's smallest neighbour.
        raised = links.join(best, F.col("peer").eqNullSafe(F.col("of")), "left").select(
            "node", F.coalesce("best", "peer").alias("peer")).distinct()
        # All smaller neighbours of a node, and the node, meet at the smallest.
        best = smallest_peers(raised)
        met = raised.join(best, F.col("node").eqNullSafe(F.col("of")))
        links = stored(met.select("node", F.col("best").alias("peer")).union(
            met.where("peer != best").select(F.col("peer").alias("node"), F.col("best").alias("peer"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "peer").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("peer").alias("root"))
        state = now
