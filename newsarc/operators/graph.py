"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsarc.session import new_work_dir


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_smallest_neighbour(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself."""
    if larger_only:
        around = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    else:
        around = links
    smallest = around.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))
    smallest = smallest.select("node", F.least("node", "smallest").alias("smallest"))
    moved = around.where("low > high") if larger_only else around
    moved = moved.join(smallest, moved["high"] == smallest["node"]).select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    if not larger_only:
        moved = moved.unionByName(smallest.select(F.col("node").alias("high"), F.col("smallest").alias("low")))
    return moved.where("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    ``links`` has two columns of one comparable type; nulls, repeats and links of a node to itself are
    ignored.  Each round links every node's larger neighbours, then its smaller ones, to the smallest
    node around it.  That keeps the components, shortens chains by a constant factor a round, and
    ends when every node is linked to its component only.  A node with very many neighbours is
    pre-aggregated for the minimum and split by the skew join for the relinking.
    """
    one, other = links.columns
    links = links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
    links = _written(links.where(F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col("high") != F.col("low"))).distinct(), "components")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = _written(_to_smallest_neighbour(_to_smallest_neighbour(links, True), False), "components")
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
