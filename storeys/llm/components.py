"""Connected components of a graph given as a table of links.

Every round hands each node's neighbours to the smallest node among them,
first the larger neighbours, then the smaller ones, until each component is a
star around its smallest node.  Paths shorten exponentially, so a few rounds do
for near-duplicate graphs; each round's links are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys.llm.shares import join_counted
from storeys.llm.text import stored


def _to_smallest(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links (node, other) with ``smallest``, the least of the node and its
    others, and the table (node, smallest, degree) itself."""
    least = stored(
        links.groupBy("node").agg(F.min("other").alias("least"), F.count(F.lit(1)).alias("degree"))
        .select("node", F.least("node", "least").alias("smallest"), "degree"), "component-hubs")
    return join_counted(links, "node", F.col("other"), least, "degree", "inner"), least


def _links(df: DataFrame) -> DataFrame:
    return df.where(F.col("node") != F.col("other")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, smallest) for each node that has a link, where ``smallest`` is
    the smallest node reachable from it.

    ``links`` has two columns of one ordered type; order, repeats and links
    from a node to itself do not matter.
    """
    a, b = links.columns
    now = stored(_links(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))), "links")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        reached, _ = _to_smallest(both)
        larger = stored(_links(reached.where(F.col("other") > F.col("node")).select(
            F.col("other").alias("node"), F.col("smallest").alias("other"))), "links")
        reached, least = _to_smallest(larger)
        now = stored(_links(
            reached.select(F.col("other").alias("node"), F.col("smallest").alias("other"))
            .unionByName(least.select("node", F.col("smallest").alias("other")))), "links")
        before, state = state, now.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
    leaves = now.select("node", F.col("other").alias("smallest"))
    return leaves.unionByName(leaves.select(F.col("smallest").alias("node"), "smallest").distinct())
