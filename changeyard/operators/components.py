"""Connected groups of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.sources.tables import write_table
from changeyard.workspace import run_folder


def connected_groups(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to the smallest node it knows, then its smaller ones. This takes
    about as many rounds as the logarithm of the longest chain. Each round is
    written out, so the plan stays short. A node tied only to itself is a group
    of its own. No group is ever brought together in one place.
    """
    run, number = run_folder(edges.sparkSession, "connected_groups"), 0
    edges = edges.where("a is not null and b is not null")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    ties = write_table(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), run, "ties")

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = None
    while (now := state(ties)) != before:
        before, number = now, number + 1
        both = ties.union(ties.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = write_table(larger, run, f"larger_{number}")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
        ties = write_table(smaller.where("a != b").distinct(), run, f"ties_{number}")
    return nodes.join(ties, nodes["node"] == ties["a"], "left").select("node", F.coalesce("b", "node").alias("root"))
