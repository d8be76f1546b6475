"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of ``links`` (columns a, b) that isn't
    the smallest of its component itself.

    Alternates two steps until each component is a star: each node hands its larger neighbours to its smallest
    one, then its smaller ones. Paths shorten by a factor each time, a star of any size is done from the start,
    and minima are aggregated before the shuffle, so a hub doesn't fill one task.
    """
    edges = work.saved(_directed(links.select("a", "b")), "edges")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = _directed(larger)
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = work.saved(_directed(smaller), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether each larger node has one link only, and no smaller node is the larger one of another link."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    uses = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return uses.filter("up > 1 OR (up = 1 AND least = 0)").count() == 0
