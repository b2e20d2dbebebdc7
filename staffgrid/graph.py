"""Groups of linked rows, found by joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.workspace import checkpointed


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (node, peer): the smallest node that it reaches.

    In each round a node takes the smallest root among its neighbours, and then
    that root's own, so chains shorten by half. Only minimums are kept, so a
    node with very many neighbours is no larger a group than any other. Links may
    be many more than Spark expects, so they are never broadcast.
    """
    ends = F.inline(F.array(F.struct("node", "peer"), F.struct(F.col("peer").alias("node"), F.col("node").alias("peer"))))
    edges = checkpointed(links.select(ends).distinct()).hint("merge")
    state = checkpointed(edges.groupBy("node").agg(F.least(F.min("peer"), F.col("node")).alias("root")))
    while True:
        of = state.select(F.col("node").alias("of"), F.col("root").alias("seen"))
        near = edges.join(of, F.col("peer") == F.col("of")).groupBy("node").agg(F.min("seen").alias("near"))
        nearer = state.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        moved = checkpointed(nearer.join(of, F.col("next") == F.col("of"))
                             .select("node", F.least("next", "seen").alias("root"), (F.least("next", "seen") < F.col("root")).alias("moved")))
        state = moved.select("node", "root")
        if moved.filter("moved").isEmpty():
            return state
