"""Connected components of a link table, by contracting its links to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recforge.llm.common import stored


HUBS = 1 << 16


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots: the smallest node it can reach.

    ``links`` has BIGINT columns ``a`` and ``b``. Each pass points every larger neighbour of a node
    to the smallest one (Kiveris et al., "Connected components in MapReduce and beyond"), so chains
    shorten by a constant factor. Minima combine before the shuffle. Fewer than ``HUBS`` nodes can have
    more than a ``HUBS``-th of all link ends each; what these reach is broadcast, and their links stay
    where they are. No other node has enough links to burden a task.
    """
    larger = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.where("a <> b").select(*larger).distinct(), "components")
    n, before = edges.count(), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The first step makes at most as many links as there are link ends.
        edges = _to_smallest(both, both.where("b > a"), 2 * n)
        edges = stored(_to_smallest(edges, edges, 2 * n).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        n, before = state[0], state


def _to_smallest(neighbours: DataFrame, moved: DataFrame, most: int) -> DataFrame:
    """Link each ``b`` of ``moved``, and ``a`` itself, to the smallest of ``a`` and its neighbours, of
    which there are ``most`` or fewer in all."""
    smallest = neighbours.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("links"))
    is_hub = F.col("links") > most // HUBS
    hubs = smallest.where(is_hub).select("a", F.col("low").alias("hub_low"))
    near_hubs = moved.join(F.broadcast(hubs), "a", "left")
    others = near_hubs.where("hub_low is null").join(smallest.where(~is_hub), "a").select("b", "low")
    linked = near_hubs.where("hub_low is not null").select("b", F.col("hub_low").alias("low")).unionAll(others)
    linked = linked.select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.unionAll(smallest.select("a", F.col("low").alias("b"))).where("a <> b")
