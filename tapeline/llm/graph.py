"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.common import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a, b``); a component is named by its least node.

    Links are moved from each node to the least of its neighbours, first for the larger neighbours
    and then for the smaller ones, until every node hangs on the least node of its component. That
    takes a few passes even for long chains. Links with a null end are left out; a link of a node
    to itself only adds the node.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.where("a <> b").select(*down).distinct(), "components")
    nodes, state = stored(nodes, "components"), None
    while state != (state := _state(links)):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        links = stored(smaller.union(least.select("a", "least")).distinct(), "components")
    found = links.groupBy("a").agg(F.min("b").alias("component"))
    return nodes.join(found, nodes.node == found.a, "left").select("node", F.coalesce("component", "node").alias("component"))
