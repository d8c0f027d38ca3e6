"""Collapse repeated deliveries of the same record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(
    df: DataFrame,
    key: str = "trip_id",
    arrival: str = "ingested_at",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row that arrived first (smallest ``arrival``).

    Exact repeats and later re-deliveries collapse onto the first delivery.  Rows
    equal in ``key`` and ``arrival`` are copies, so the pick is deterministic.
    Only ``columns`` (default: all) travel through the shuffle, which is
    hash-partitioned on ``key`` after a map-side partial aggregate, so repeats
    inside one input split are dropped before they are shuffled.  Each column is
    picked on its own: numbers and times are then aggregated by hash, without a sort.
    """
    keep = [c for c in (columns if columns is not None else df.columns) if c != key]
    if not keep:
        return df.select(key).distinct()
    return df.groupBy(key).agg(*[F.min_by(c, arrival).alias(c) for c in keep])
