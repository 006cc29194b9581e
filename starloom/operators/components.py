"""Connected components of a graph given as a table of edges.

Alternating star contraction: in turn, every node links its larger neighbours to the smallest
node around it, and then its smaller neighbours to the smallest of them.  Both steps keep the
components whole and shorten paths fast, so chains of any length need few rounds, and the loop
ends only when the edges no longer change: each node then points to the smallest node of its
component.  Every step is an aggregation and a join, so no task or group holds a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.workspace import discard, stage_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (src, dst); the component is its smallest node.

    Repeated edges and loops are allowed; edges with a null end are left out.
    """
    edges = edges.select("src", "dst").dropna()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    nodes = stage_parquet(nodes, "component-nodes")
    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links, before = stage_parquet(links.distinct(), "component-links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, old = state, links
        links = stage_parquet(_link_smaller(_link_larger(links)), "component-links")
        discard(old)
    found = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _link_larger(links: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node among itself and all neighbours."""
    least = links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("least"))
    return (
        links.join(least.withColumnRenamed("node", "dst"), "dst", "left")
        .select("src", F.coalesce("least", "dst").alias("dst"))
        .distinct()
    )


def _link_smaller(links: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("least"))
    across = links.join(least, "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return across.union(least).distinct()
