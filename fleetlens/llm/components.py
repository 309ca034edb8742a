"""Connected components of a graph that is given as a table of links.

Each step hangs every vertex and its neighbours below the smallest of them,
first for larger neighbours, then for smaller ones.  Links turn into stars
around each component's smallest vertex after a number of steps that grows
with the logarithm of the component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import store


def _towards_least(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    far = (both.where("b > a").join(least, "a")
           .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct())
    down = far.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    near = down.groupBy("a").agg(F.min("b").alias("root"))
    return (down.join(near, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(near.select("a", F.col("root").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has columns a and b (long); returns vertex and component, the
    smallest vertex that links reach.  Vertices without links to others are left out."""
    links = store(links.where("a != b").select("a", "b").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        state, links = now, store(_towards_least(links), "links")
