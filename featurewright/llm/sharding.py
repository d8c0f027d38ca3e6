"""Shards of near-equal size from sampled splitters.

Records are ordered by a hash of their text and id, so equal texts lie together
and no order of the input survives.  Size-weighted samples of that order give
splitters; exact totals between splitters then turn each record's place in the
order into the number of bytes before it, and the shards cut that running total
into equal parts.  All steps are DataFrame expressions; only one pair of totals
per splitter reaches the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 8
LOW_HALF = 0xFFFFFFFF


def record_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none for null) plus one."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _order_key(text: Column, key: Column) -> Column:
    """Equal texts share the upper half; the id spreads many copies over the lower half."""
    return F.xxhash64(text).bitwiseAND(F.lit(~LOW_HALF)).bitwiseOR(F.xxhash64(key).bitwiseAND(F.lit(LOW_HALF)))


def _longs(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _cell_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below ``key``, by binary search."""
    n = len(splitters)
    if not n:
        return F.lit(0)
    found = _longs(splitters)
    steps = [1 << i for i in reversed(range(n.bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when(
            (at + step <= n) & (F.element_at(found, F.least(at + step, F.lit(n))) <= key), at + step
        ).otherwise(at),
    )


def _sampled_splitters(work: DataFrame, n: int) -> list[int]:
    """Keys of ``n`` records drawn with odds in proportion to their size, in order."""
    draw = (F.xxhash64("key", F.lit("splitter")).bitwiseAND(F.lit((1 << 52) - 1)) + 1) / float(1 << 52)
    drawn = work.select("key", (-F.log(draw) / F.col("size")).alias("wait")).orderBy("wait", "key").limit(n)
    return sorted({r["key"] for r in drawn.collect()})


def _ranges(cells: list[tuple[int, int]], n_ranges: int) -> list[int]:
    """First cells of the ranges.

    Ranges first hold equal numbers of samples; one whose exact rows or bytes
    exceed twice the mean is subdivided at the samples inside it.
    """
    width = max(1, -(-len(cells) // n_ranges))
    limits = [2 * sum(c[i] for c in cells) / n_ranges for i in (0, 1)]
    starts = []
    for first in range(0, len(cells), width):
        starts.append(first)
        held = cells[first : first + width]
        if any(sum(c[i] for c in held) > limits[i] for i in (0, 1)):
            filled = [0, 0]
            for at, cell in enumerate(held, first):
                if at > first and any(filled[i] + cell[i] > limits[i] / 2 for i in (0, 1)):
                    starts.append(at)
                    filled = [0, 0]
                filled = [filled[i] + cell[i] for i in (0, 1)]
    return starts


def shard_by_size(
    docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id", carry: Sequence[str] | None = None
) -> DataFrame:
    """Deal every row of ``docs`` into ``shards`` shards of near-equal bytes.

    Returns the columns ``carry`` (all by default) with ``size`` (UTF-8 bytes of the text plus one),
    ``shard`` (from 0) and ``slot`` (place within the shard, gapless from 0).
    Input columns with these names are replaced.  A null text counts as empty;
    null keys, repeated rows and ties are placed like any others; an empty table
    gives an empty result.  Each shard's bytes differ from the mean by at most
    about one record.  Reruns over the same rows agree, up to the order of rows
    that are equal in text and key.
    """
    kept = [c for c in (carry or docs.columns) if c not in ("size", "shard", "slot")]
    work = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        _order_key(docs[text], docs[key]).alias("key"),
        record_size(docs[text]).alias("size"),
    )
    n_ranges = max(8 * shards, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    splitters = _sampled_splitters(work, n_ranges * SAMPLES_PER_RANGE)
    totals = {
        r["cell"]: (r["n"], r["bytes"])
        for r in work.groupBy(_cell_of(F.col("key"), splitters).alias("cell"))
        .agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
        .collect()
    }
    cells = [totals.get(i, (0, 0)) for i in range(len(splitters) + 1)]
    starts = _ranges(cells, n_ranges)
    before = [list(accumulate((c[i] for c in cells), initial=0)) for i in (0, 1)]
    rows_before, bytes_before = ([b[i] for i in starts] for b in before)
    total = max(1, before[1][-1])

    bounds = [splitters[i - 1] for i in starts[1:]]
    ordered = Window.partitionBy("range").orderBy("key", "size")
    offset = lambda values: F.element_at(_longs(values), F.col("range") + 1)
    placed = work.withColumn("range", _cell_of(F.col("key"), bounds)).withColumns({
        "bytes_to": offset(bytes_before) + F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
        "place": offset(rows_before) + F.row_number().over(ordered) - 1,
    })
    middle = 2 * F.col("bytes_to") - F.col("size")
    placed = placed.withColumn("shard", F.floor(middle * shards / F.lit(2 * total)).cast("int"))

    # A shard starts after the records of its first range that still belong to earlier shards.
    first_range = [bisect_right([b * shards for b in bytes_before], total * s) - 1 for s in range(1, shards)]
    split = (
        placed.where(F.col("range").isin(sorted(set(first_range)))).groupBy("range", "shard").count().collect()
    )
    first_place = [0] + [
        rows_before[r] + sum(x["count"] for x in split if x["range"] == r and x["shard"] < s)
        for s, r in enumerate(first_range, 1)
    ]
    slot = F.col("place") - F.element_at(_longs(first_place), F.col("shard") + 1)
    return placed.select("row.*", "size", "shard", slot.alias("slot"))
