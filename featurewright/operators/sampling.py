"""Seeded splits that do not depend on partitioning or row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.hashing import unit_hash
from featurewright.operators.order import grouped_prefix_sums


def hash_split(
    df: DataFrame, keys: Sequence[str], weights: Sequence[float], names: Sequence[str], seed: int, out: str = "split"
) -> DataFrame:
    """Assign each row a split by thresholds on a seeded hash of ``keys``.

    Rows with equal keys land in the same split; shares follow ``weights``
    (normalised) up to sampling noise.
    """
    total = float(sum(weights))
    u = unit_hash(seed, *keys)
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    expr: Column = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names[:-1]))):
        expr = F.when(u < F.lit(edge), F.lit(name)).otherwise(expr)
    return df.withColumn(out, expr)


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    fractions: Sequence[float],
    names: Sequence[str],
    seed: int,
    out: str = "split",
) -> DataFrame:
    """Exact per-class split sizes: ``floor(f * n)`` rows of a class of ``n`` go to
    each split but the last, which takes the rest.

    Rows are ranked within their class by a seeded hash of ``key`` (ties by
    key); the rank comes from a grouped prefix count, so no class is ranked in
    a single task.  ``key`` must be unique.  Rows with a NULL label are dropped.
    """
    labeled = df.where(F.col(label).isNotNull())
    # Rank on (key, label) only, so wide rows are shuffled once, by the final join.
    keys = labeled.select(key, label).withColumn("_h", unit_hash(seed, key))
    ranked = grouped_prefix_sums(keys, [label], ["_h", key], {"_rank": F.lit(1)})
    sizes = keys.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    joined = ranked.join(sizes, label, "inner")
    expr: Column = F.lit(names[-1])
    cum = F.lit(0)
    bounds = []
    for f in fractions[:-1]:
        cum = cum + F.floor(F.col("_n") * F.lit(f))
        bounds.append(cum)
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(F.col("_rank_before") < bound, F.lit(name)).otherwise(expr)
    assigned = joined.select(key, expr.alias(out))
    return labeled.join(assigned, key, "inner")
