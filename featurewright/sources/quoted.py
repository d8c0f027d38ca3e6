"""Delimited text files whose quoted fields may hold line breaks, read in parallel.

A line break ends a record only outside quotes, and a task that starts in the middle of
a file cannot know where it stands.  A first pass therefore counts the quotes of every
block of every file: an odd number before a block means that it begins inside a field.
With that, the second pass puts lines together to records within each block, and only
the few records that cross a border are joined afterwards.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurewright.operators.order import materialize
from featurewright.session import ship_package

PIECES = "file string, block long, record string, begins boolean, ends boolean"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The physical lines of all files, in file order within each block."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))


def _inside_quotes(lines: DataFrame) -> set[tuple[str, int]]:
    """The blocks that begin inside a quoted field."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    odd = counted.select("file", "block", (F.sum("quotes").over(earlier) % 2 == 1).alias("inside")).where("inside")
    return {(r["file"], r["block"]) for r in odd.collect()}


def _records(batches: Iterator[pd.DataFrame], inside: set[tuple[str, int]]) -> Iterator[pd.DataFrame]:
    """Records of each block; those that began before it or go on after it are marked."""
    at, held, begins, odd = None, [], True, 0

    def rest() -> list[tuple]:
        return [(*at, "\n".join(held), begins, not odd)] if held else []

    for batch in batches:
        found = []
        files, blocks, lines = batch["file"].to_numpy(), batch["block"].to_numpy(), batch["value"].to_numpy()
        quotes = batch["value"].str.count('"').to_numpy()
        for file, block, line, count in zip(files, blocks, lines, quotes, strict=True):
            if (file, block) != at:
                found += rest()
                at, held, odd = (file, block), [], int((file, block) in inside)
                begins = not odd
                if block == 0:  # the header
                    continue
            elif not odd:
                found += rest()
                held, begins = [], True
            held.append(line)
            odd = (odd + count) % 2
        yield pd.DataFrame(found, columns=["file", "block", "record", "begins", "ends"])
    if held:
        yield pd.DataFrame(rest(), columns=["file", "block", "record", "begins", "ends"])


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record below the header line of each file as its raw text in ``record``; blank lines are skipped."""
    ship_package(spark)
    lines = _lines(spark, path)
    pieces = materialize(spark, lines.mapInPandas(partial(_records, inside=_inside_quotes(lines)), PIECES), "quoted_records")
    whole = pieces.where("begins and ends").select("file", "block", "record")
    in_order = Window.partitionBy("file").orderBy("block", "begins")
    cut = pieces.where("not (begins and ends)").withColumn("nth", F.sum(F.col("begins").cast("int")).over(in_order))
    parts = F.array_sort(F.collect_list(F.struct("block", "begins", "record")))
    joined = cut.groupBy("file", "nth").agg(parts.alias("parts"))
    joined = joined.select("file", F.col("parts")[0]["block"].alias("block"), F.array_join("parts.record", "\n").alias("record"))
    return whole.union(joined).where("record not in ('', '\r')").select("file", "record")


def read_quoted(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Typed rows of UTF-8 files that begin with a header line of column names.

    A field with a separator, quote or line break stands in double quotes, with quotes
    inside doubled.  An empty field is NULL without quotes and an empty text with them;
    text is kept to the letter.  Columns are found by their names in the header, which
    all files share, and those not in ``schema`` are dropped.  A record that does not fit
    its types stops the read.
    """
    header = spark.read.option("lineSep", "\n").text(path).where(F.length("value") > 0).first()
    if header is None:
        return spark.createDataFrame([], schema)
    first = header["value"].rstrip("\r")
    names = [n.strip().strip('"') for n in first.lstrip("\ufeff").split(sep)]
    types = {f.name: f.dataType.simpleString() for f in schema}
    missing = set(types) - set(names)
    if missing:
        raise ValueError(f"columns not in the header: {sorted(missing)}")
    nothing = uuid.uuid4().hex  # stands for NULL while an empty text is empty
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "FAILFAST", "nullValue": nothing, "emptyValue": "", "lineSep": "\n"}
    fields = ", ".join(f"`{n}` {types.get(n, 'string')}" for n in names)
    parsed = quoted_records(spark, path).select(F.from_csv(F.regexp_replace("record", "\r$", ""), fields, options).alias("row"))
    return parsed.select(*[F.col(f"row.`{f.name}`") for f in schema])


def import_table(spark: SparkSession, path: str, schema: StructType, name: str) -> DataFrame:
    """Save the rows of quoted files as a columnar table and register it as ``name`` for SQL, in place of an earlier one."""
    table = materialize(spark, read_quoted(spark, path, schema), name)
    table.createOrReplaceTempView(name)
    return spark.table(name)
