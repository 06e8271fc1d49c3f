"""Connected components of a graph given as a table of links.

Two steps alternate until nothing changes: every node links its larger
neighbours to the smallest node it knows, then its smaller ones. Each step
shortens long paths by a constant factor, so the number of rounds grows with
the logarithm of the longest chain. Neighbours are never gathered: the
smallest one is a grouped minimum, which aggregates before the shuffle, so a
node linked to a third of all others is no burden to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.session import Intermediates, store


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node with a link to another: the smallest node it is connected with.

    ``left`` and ``right`` are columns of one orderable type. Links with a
    null side, links of a node to itself and repeated links do not matter.
    """
    tables = Intermediates()
    high, low = F.greatest(left, right), F.least(left, right)
    links = links.where(F.col(left) != F.col(right)).select(high.alias("high"), low.alias("low"))
    known = tables.store(links.distinct(), "known-links")
    before, now = None, _signature(known)
    while now != before:
        both = known.unionByName(known.select(F.col("low").alias("high"), F.col("high").alias("low")))
        # Written as a table, so that the join can split the rows of a node with very many links.
        nearest = tables.store(both.groupBy("high").agg(F.min("low").alias("low")), "nearest").select(
            F.col("high").alias("centre"), F.least("high", "low").alias("nearest")
        )
        larger = both.join(nearest, F.col("high") == F.col("centre")).where("low > centre")
        known = tables.store(larger.select(F.col("low").alias("high"), F.col("nearest").alias("low")).distinct(), "known-links")
        tables.keep_only(known)
        smallest = tables.store(known.groupBy("high").agg(F.min("low").alias("nearest")), "nearest")
        nearest = smallest.withColumnRenamed("high", "centre")
        smaller = known.join(nearest, F.col("high") == F.col("centre")).where("low <> nearest")
        known = tables.store(
            smaller.select(F.col("low").alias("high"), F.col("nearest").alias("low"))
            .unionByName(nearest.select(F.col("centre").alias("high"), F.col("nearest").alias("low")))
            .distinct(),
            "known-links",
        )
        tables.keep_only(known)
        before, now = now, _signature(known)
    roots = known.select("low").distinct()
    return known.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.select(F.col("low").alias("node"), F.col("low").alias("component"))
    )


def bipartite_components(nodes: DataFrame, edges: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest ``left`` id each node is connected with through shared ``right`` values.

    ``nodes`` has the column ``left`` (every node, linked or not); ``edges``
    has ``left`` and ``right``. Returns ``left, component`` for each distinct
    node of ``nodes`` and of the edges.
    """
    links = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(left, right).distinct()
    # Nodes that share a right-hand value are all linked to the smallest of them.
    first = store(links.groupBy(right).agg(F.min(left).alias("_first")), "first-of-each")
    found = connected_components(links.join(first, right), left, "_first")
    everyone = nodes.select(left).unionByName(links.select(left)).where(F.col(left).isNotNull()).distinct()
    return everyone.join(found, F.col(left) == F.col("node"), "left").select(
        left, F.coalesce("component", left).alias("component")
    )
