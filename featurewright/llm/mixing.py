"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies.  Documents
are put in order of size within their source; the running sum of expected copies
starts at one random offset, and a document is emitted once for each whole
number that the sum crosses.  Because the order follows size, the words taken
stay close to the target.
"""

from __future__ import annotations

import hashlib

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_COPIES = 3
#: Parts of a cell; a fixed number, so that the same rows are taken under any session settings.
SALTS = 256


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(n: int) -> list[float]:
    """1, 2, 3, 1, 2, 3, ... for sources in code point order, null last."""
    return [1.0 + i % 3 for i in range(n)]


def capped_shares(sizes: Sequence[int], weights: Sequence[float], cap: float = MAX_COPIES) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``, none above ``cap`` times its own size.

    What a capped source cannot take is shared again among the others by weight.
    """
    target = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight >= cap * sizes[i]}
        if not full:
            for i in open_:
                target[i] = left * weights[i] / weight
            break
        for i in full:
            target[i] = float(cap * sizes[i])
        left -= sum(target[i] for i in full)
        open_ -= full
    return target


def _offset(seed: int, source: str) -> float:
    """A random start in [0, 1) for a source, the same in every run."""
    digest = hashlib.sha256(f"{seed}:{source}".encode()).digest()
    return int.from_bytes(digest[:2], "big") / 65536


def mix_sources(
    docs: DataFrame,
    weights: Callable[[int], Sequence[float]] = repeating_weights,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Say how many copies of each document the mix takes.

    ``weights`` gets the number of sources and returns one weight each, for the
    sources in code point order with null last.  Returns every input row with
    ``size`` (words), ``source_size``, ``target`` (words wanted from its source)
    and ``copies`` (0 to 3); input columns with these names are replaced.  Null
    and empty texts have size 0.  Rows that tie in size are ordered by key;
    repeated rows count separately.  One total per source reaches the driver.
    """
    spark = docs.sparkSession
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c not in added]
    work = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.coalesce(F.concat(F.lit("="), docs[source].cast("string")), F.lit("")).alias("of"),
        docs[key].alias("key"),
        word_count(docs[text]).alias("size"),
    )
    # Cells order each source by size in steps of a twelfth of an octave; salts keep every cell small.
    cell = ["of", "step", "salt"]
    work = work.withColumns({
        "step": F.floor(F.log2(F.col("size") + 1) * 12).cast("int"),
        "salt": F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int"),
    })
    cells = work.groupBy(*cell).agg(F.count("*").alias("n"), F.sum("size").alias("words"))

    totals = {r["of"]: r["words"] for r in cells.groupBy("of").agg(F.sum("words").alias("words")).collect()}
    names = sorted(totals, key=lambda s: (s == "", s))
    targets = capped_shares([totals[s] for s in names], weights(len(names)))
    shares = spark.createDataFrame(
        [
            (s, totals[s], t, t / totals[s] if totals[s] else 0.0, _offset(seed, s))
            for s, t in zip(names, targets, strict=True)
        ],
        "of string, source_size long, target double, rate double, start double",
    )
    earlier = Window.partitionBy("of").orderBy("step", "salt").rowsBetween(Window.unboundedPreceding, -1)
    before = cells.select(*cell, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    place = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "key")) - 1
    crossed = lambda n: F.floor(n * F.col("rate") + F.col("start"))
    at = F.col("before") + F.col("place")
    return (
        work.withColumn("place", place)
        .join(before, cell)
        .join(shares, "of")
        .select("row.*", "size", "source_size", "target", (crossed(at + 1) - crossed(at)).cast("int").alias("copies"))
    )


def take_copies(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    picked = [F.col(f"`{c}`") for c in columns]
    return mixed.where("copies > 0").select(*picked, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")
