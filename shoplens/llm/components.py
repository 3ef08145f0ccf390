"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (``node``, ``component``) per linked node; the component is its smallest node.

    Each pass moves every node's links to the smallest node it knows of, first for its
    larger neighbours and then for its smaller ones, until all components are stars; that
    takes a number of passes logarithmic in the longest chain.  A pass keeps at most as
    many links as before, and a node with very many links meets only a minimum that is
    taken before the shuffle.  Each pass is checkpointed to the shared folder.  Links with
    a null end or from a node to itself say nothing and are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    ).distinct().checkpoint()
    seen = None
    while (now := _fingerprint(edges)) != seen and now[0]:
        seen = now
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = large.distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = small.union(least).distinct().checkpoint()
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(edges.select("low", "low")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of links and a sum over them that changes when any of them does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())
