"""General frame utilities: names, tagged unions, SQL over bound frames,
regular time grids, indexed pandas-API views and user functions.

User functions are the slow path: prefer native column expressions.  When
Python is needed, the vectorised forms (``apply_columns``, ``apply_batch``)
move Arrow batches, never single rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from featurewright.session import ship_package


def normalize_names(df: DataFrame, fn: Callable[[str], str] | None = None) -> DataFrame:
    """Rename every column with ``fn`` (default: spaces become underscores)."""
    fn = fn or (lambda name: name.replace(" ", "_"))
    return df.toDF(*[fn(c) for c in df.columns])


def union_tagged(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union by column name, keeping duplicates, with a ``tag`` column naming each row's frame.

    Columns missing from a frame are NULL for its rows.
    """
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no frames to union")
    return out


def sql(spark: SparkSession, query: str, **frames) -> DataFrame:
    """Run ``query`` with ``{name}`` placeholders bound to Spark or pandas frames."""
    bound = {k: (spark.createDataFrame(v) if isinstance(v, pd.DataFrame) else v) for k, v in frames.items()}
    return spark.sql(query, **bound)


def time_grid(spark: SparkSession, start: dt.datetime, periods: int, step: dt.timedelta, name: str = "ts") -> DataFrame:
    """``periods`` timestamps from ``start`` (UTC) every ``step``, generated on executors."""
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    first = int(start.timestamp()) * 1_000_000 + start.microsecond
    step_us = int(step.total_seconds() * 1_000_000)
    return spark.range(periods).select(F.timestamp_micros(F.lit(first) + F.col("id") * F.lit(step_us)).alias(name))


def to_indexed(df: DataFrame, index_col: str):
    """A pandas-API view of ``df`` indexed by a real key column."""
    return df.pandas_api(index_col=index_col)


def from_indexed(psdf, index_col: str) -> DataFrame:
    """Back from a pandas-API frame to a DataFrame, keeping its index as ``index_col``."""
    return psdf.to_spark(index_col=index_col)


def scalar_udf(fn: Callable, return_type: DataType | str):
    """A typed row function (Arrow-batched transfer); usable as a decorator's target."""
    return F.udf(fn, return_type, useArrow=True)


def apply_columns(df: DataFrame, fn: Callable[[pd.Series], pd.Series], return_type: DataType | str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Apply a vectorised series -> series function to each column (Arrow batches)."""
    ship_package(df.sparkSession)
    udf = F.pandas_udf(fn, return_type)
    cols = list(columns or df.columns)
    return df.select(*[udf(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def apply_batch(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Apply a frame -> frame function to every Arrow batch; it may change rows and columns."""
    ship_package(df.sparkSession)

    def run(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)
