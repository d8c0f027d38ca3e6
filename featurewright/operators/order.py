"""Whole-table order without a single-task window.

A window with an ORDER BY but no PARTITION BY runs in one task.  Instead the
rows are dealt into key ranges and sorted there, and each range's rows are
shifted by the size (or sum) of all ranges before it.  Only one row per range
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurewright.session import run_dir


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back (cuts lineage)."""
    path = f"{run_dir(spark, job)}/data"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def in_ranges(spark: SparkSession, df: DataFrame, order_by: Sequence[str], ranges: int | None = None) -> DataFrame:
    """``df``, written in ranges of ``order_by``, with the range (``_range``) and place in it (``_place``) of each row.

    A leading value that fills more than one range is split by the other columns.
    """
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    # The id counts up within a partition and holds the partition's number above its lower 33 bits.
    written = materialize(spark, ordered.withColumn("_id", F.monotonically_increasing_id()), "order")
    return written.withColumns(
        {"_range": F.shiftright("_id", 33).cast("int"), "_place": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}
    ).drop("_id")


def _before(totals: dict[int, float], kind: str) -> Column:
    """The total of all ranges before a row's own."""
    each = [totals.get(i) or 0 for i in range(max(totals, default=0) + 1)]
    return F.array(*[F.lit(x).cast(kind) for x in accumulate(each[:-1], initial=0)])[F.col("_range")]


def global_position(
    spark: SparkSession, df: DataFrame, order_by: Sequence[str], position: str = "position", ranges: int | None = None
) -> DataFrame:
    """Add ``position``: 0-based place of each row in ``order_by`` order over the whole table.

    Rows that are equal in ``order_by`` get consecutive places in any order.
    """
    placed = in_ranges(spark, df, order_by, ranges)
    sizes = {r["_range"]: r["count"] for r in placed.groupBy("_range").count().collect()}
    return placed.withColumn(position, _before(sizes, "long") + F.col("_place")).drop("_range", "_place")


def global_running_sum(
    spark: SparkSession,
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    out: str,
    position: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over this row and every earlier row (NULLs skipped).

    With ``position`` also adds the 1-based place of each row.
    """
    placed = in_ranges(spark, df, order_by, ranges).withColumn("_v", value)
    totals = placed.groupBy("_range").agg(F.count("*").alias("n"), F.sum("_v").alias("s")).collect()
    earlier = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = _before({r["_range"]: r["s"] for r in totals}, "double") + F.coalesce(F.sum("_v").over(earlier), F.lit(0.0))
    res = placed.withColumn(out, running)
    if position:
        res = res.withColumn(position, _before({r["_range"]: r["n"] for r in totals}, "long") + F.col("_place") + 1)
    return res.drop("_range", "_place", "_v")


def grouped_prefix_sums(df: DataFrame, groups: Sequence[str], order_by: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Add ``<name>_before`` = sum of each value over the earlier rows of the same group.

    Rows are ordered by ``order_by`` within each group.  The whole table is dealt into
    ranges of group and order, as many as there are shuffle partitions, so a large group
    is shared out over many tasks; each range is shifted by what its groups hold in
    earlier ranges.
    """
    g = list(groups)
    placed = in_ranges(df.sparkSession, df.withColumns({f"_v_{n}": v for n, v in values.items()}), [*g, *order_by])
    totals = placed.groupBy("_range", *g).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    ranges_before = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_range").alias("_g_range"), *[F.col(c).alias(f"_g_{c}") for c in g],
        *[F.coalesce(F.sum(f"_t_{n}").over(ranges_before), F.lit(0)).alias(f"_o_{n}") for n in values],
    )
    same = placed["_range"] == offsets["_g_range"]
    for c in g:
        same = same & placed[c].eqNullSafe(offsets[f"_g_{c}"])
    rows_before = Window.partitionBy(placed["_range"], *g).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(offsets, same).select(
        *[placed[c] for c in df.columns],
        *[(F.col(f"_o_{n}") + F.coalesce(F.sum(f"_v_{n}").over(rows_before), F.lit(0))).alias(f"{n}_before") for n in values],
    )
