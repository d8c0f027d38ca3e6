"""Column profiles that are stored once and merged later.

Each stored row profiles one column over one part of a table, such as a day.  It holds
counts, a sum and the extremes, a sketch of the distinct values and a sketch of their
ranks.  Any set of parts is then profiled by merging its rows, without the table itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.functions.numbers import present

# 2^14 registers estimate distinct counts with a standard error of 0.8 percent (16 KB).
DISTINCT_LOG_SIZE = 14
# Ranks are within 0.4 percent of the row count in 99 of 100 cases.
RANK_SIZE = 800
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def column_sketches(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row for each ``by`` group and numeric column; NULL and NaN count as missing.

    Columns: ``rows``, ``n`` (present values), ``total``, ``min``, ``max``, and the sketches
    ``distinct_values`` and ``ranks``.
    """
    cells = []
    for c in columns:
        value = present(F.col(c).cast("double"))
        cells.append(F.struct(
            F.lit(c).alias("column"),
            F.count(F.lit(1)).alias("rows"),
            F.count(value).alias("n"),
            F.sum(value).alias("total"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            # The distinct sketch takes no doubles, so it holds their hashes.
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_LOG_SIZE).alias("distinct_values"),
            F.kll_sketch_agg_double(value, RANK_SIZE).alias("ranks"),
        ))
    return df.groupBy(*by).agg(F.array(*cells).alias("_cells")).select(*by, F.inline("_cells"))


def merged_profile(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Profile of each ``by`` group and column from the stored rows that fall into it.

    Counts, mean and extremes are exact; ``distinct_approx`` and the quartiles are estimates,
    and quartiles are always values that occur.  Without present values all statistics but
    the counts are NULL.
    """
    merged = sketches.groupBy(*by, "column").agg(
        F.sum("rows").alias("rows"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.hll_union_agg("distinct_values").alias("distinct_values"),
        F.kll_merge_agg_double("ranks", RANK_SIZE).alias("ranks"),
    )
    held = F.col("n") > 0
    quartiles = {q: F.when(held, F.kll_sketch_get_quantile_double("ranks", F.lit(p))) for q, p in QUARTILES.items()}
    return merged.select(
        *by,
        "column",
        "rows",
        (F.col("rows") - F.col("n")).alias("missing"),
        F.when(held, F.hll_sketch_estimate("distinct_values")).otherwise(0).alias("distinct_approx"),
        F.try_divide("total", "n").alias("mean"),
        "min",
        *[q.alias(name) for name, q in quartiles.items()],
        "max",
    )
