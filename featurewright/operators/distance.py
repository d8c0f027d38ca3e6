"""How far one distribution lies from another, exactly, for any number of groups.

The distance of two distributions is the largest difference between the shares of their
values up to any number (the Kolmogorov-Smirnov statistic).  Both shares come from
cumulative counts over one whole-table order each, so no group has to fit one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.operators.order import global_running_sum


def cumulative_shares(counts: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``(groups, value, upto, before)``: the share of a group's ``n`` up to each of its values, and below it.

    ``counts`` holds each value of a group once.
    """
    running = global_running_sum(counts.sparkSession, counts, [*groups, value], F.col("n"), "_upto")
    ends = running.groupBy(*groups).agg(F.max("_upto").alias("_end"), F.sum("n").alias("_total"))
    own = F.col("_upto") - F.col("_end") + F.col("_total")
    return running.join(ends, list(groups)).select(
        *groups, value, F.try_divide(own, "_total").alias("upto"), F.try_divide(own - F.col("n"), "_total").alias("before")
    )


def distribution_distance(rows: DataFrame, base: DataFrame, groups: Sequence[str], kind: str, value: str) -> DataFrame:
    """``distance`` of each group's values of a ``kind`` from the values of that kind in ``base``.

    Both tables are in long form, a row for each value; NULL and NaN are left out.  Groups
    without values have no row; a kind without values in ``base`` has a NULL distance.
    """
    rows, base = (t.where(F.col(value).isNotNull() & ~F.isnan(value)) for t in (rows, base))
    counted = rows.groupBy(*groups, kind, value).agg(F.count("*").alias("n"))
    # The shares can only be furthest apart at a value of the rows or just below it,
    # so the base is ranked together with those values.
    ranked = base.select(kind, value, F.lit(1).alias("n")).union(counted.select(kind, value, F.lit(0)))
    ranked = cumulative_shares(ranked.groupBy(kind, value).agg(F.sum("n").alias("n")), [kind], value)
    own = cumulative_shares(counted, [*groups, kind], value)
    both = own.join(ranked.select(kind, value, F.col("upto").alias("_upto"), F.col("before").alias("_before")), [kind, value])
    apart = F.greatest(F.abs(F.col("upto") - F.col("_upto")), F.abs(F.col("before") - F.col("_before")))
    return both.groupBy(*groups, kind).agg(F.max(apart).alias("distance"))
