"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node with a link.

    ``links`` has two columns of one comparable type, in any order and with repeats.  Large-star and
    small-star steps alternate until every node points at its root: each replaces links by links to
    the smallest neighbour, and keeps their number from growing.  Every step is a grouping and a
    join, stored in the shared folder, so a lost executor costs one step at most.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v").distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        mark = tuple(edges.select(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if mark == before or not mark[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before = mark
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("_m")).withColumn("_m", F.least("_u", "_m"))
        large = (both.filter("v > u").join(least, F.col("u") == F.col("_u"))
                 .select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct())
        large = materialize(large, "links")
        least = large.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("_m"))
        small = (large.join(least, F.col("u") == F.col("_u")).filter("v != _m")
                 .select(F.col("v").alias("u"), F.col("_m").alias("v")))
        edges = materialize(small.union(least).distinct(), "links")
