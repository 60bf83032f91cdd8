"""Connected components of a graph of any size, with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.llm.staging import Staging


def _toward_least(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each vertex, and the vertex, with its least neighbour."""
    both = edges.union(edges.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _least_of_smaller(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours with the least of them; edges have u > v."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def _is_stars(edges: DataFrame) -> bool:
    """Whether every vertex has either one smaller neighbour or none, and those with one aren't themselves neighbours."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("in")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    ends = ends.groupBy("id").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return ends.where("out > 1 or out = 1 and in = 1").isEmpty()


def components(edges: DataFrame, staging: Staging) -> DataFrame:
    """``id`` and ``component`` (the least id reachable, itself included) of every linked vertex.

    ``edges`` has two long columns; direction, repeats and self-links don't
    matter. Each round replaces every vertex's edges by edges to the least
    vertex around it (alternately over all and over smaller neighbours), which
    ends with a star per component after a number of rounds that grows with
    the logarithm of the longest path. No round gathers the neighbours of a
    vertex: the rows of a hub are joined with its minimum, which Spark can split.
    Vertices without a link to another are absent.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges = staging.keep(edges)
    while not _is_stars(edges):
        for move in (_toward_least, _least_of_smaller):
            moved = staging.keep(move(edges).where("u > v").distinct())
            staging.drop(edges)
            edges = moved
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
