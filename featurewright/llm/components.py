"""Connected components of an edge table, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.operators.order import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node moves to the smallest node that it can reach from there."""
    both = edges.union(edges.select("low", "high")).toDF("at", "to")
    least = both.groupBy("at").agg(F.min("to").alias("least"))
    return both.where("to > at").join(least, "at").select(F.col("to").alias("high"), F.least("at", "least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every neighbour below a node moves to the smallest of them, and so does the node."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high")
    return (
        moved.where("low > least")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(least.select("high", F.col("least").alias("low")))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, for an edge table of two id columns.

    Returns ``node`` and ``component`` for every node that has an edge to another
    node; repeated edges, loops and edges with a null end are ignored.  Large-star
    and small-star steps alternate until nothing changes, which takes a number of
    rounds in the order of the logarithm of the table; each round is written to
    the shared folder, so lost executors cost one round at most.
    """
    spark = edges.sparkSession
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    now = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    now, seen = materialize(spark, now, "components"), None
    state = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    while (found := now.select(state).first()[0]) != seen:
        seen = found
        now = materialize(spark, _small_star(_large_star(now)).distinct(), "components")
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        now.select("low", "low").distinct()
    )
