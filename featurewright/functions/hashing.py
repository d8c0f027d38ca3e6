"""Seeded, partition-independent pseudo-random numbers derived from keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int, *keys) -> Column:
    """A uniform number in [0, 1) from ``md5("<seed>:<key>...")``.

    The first 13 hex digits (52 bits) of the digest are scaled to [0, 1).  The
    value depends only on the seed and the key values, never on partitioning or
    row order, and the same digest is available in other SQL engines.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("\u0000")) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    top = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
    return top.cast("double") / F.lit(float(1 << 52))
