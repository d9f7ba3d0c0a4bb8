"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id reachable from it.

    ``links`` has long columns ``a`` and ``b``; order, repeats and self-links don't matter.
    Returns ``id``, ``component_id`` for each id that has a link to another, except the smallest
    of each component.

    Alternates the large-star and small-star steps: each links a node's neighbours to the
    smallest of them, until nothing changes. Neighbours meet in aggregates and joins only, so no
    task holds a node's whole neighbourhood.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(small.union(least).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        before = state
