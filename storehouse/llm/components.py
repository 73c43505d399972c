"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.session import new_run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``: long) with the smallest node it is connected to.

    Returns ``node`` and ``component``. Self-links, repeated links and links
    with a missing end are allowed; the latter are ignored.

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest node nearby, until nothing changes; the number of rounds grows
    with the logarithm of the size. Each step is stored in the session's shared
    folder, which cuts the lineage and survives lost executors. It also lets the
    neighbours of a node with very many be split among tasks.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def pointed(edges: DataFrame, keep: str, name: str) -> DataFrame:
        """Edges (a, b) hold each neighbour b of a; those that ``keep`` selects point to the smallest node near a."""
        least = stored(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), f"least-{name}")
        near = edges.join(least, "a")
        return near.filter(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b and a is not null and b is not null").distinct(), "links")
    state, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Always from the larger to the smaller node.
        outward = stored(pointed(both, "b > a", f"outward-{turn}").distinct(), f"outward-{turn}")
        inward = pointed(outward, "b != least", f"inward-{turn}").unionByName(
            outward.groupBy("a").agg(F.min("b").alias("b")))
        edges = stored(inward.filter("a != b").distinct(), f"round-{turn}")
        before, turn = state, turn + 1
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
