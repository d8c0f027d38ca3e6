"""Delimited text sources and columnar conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True, infer_schema: bool = False) -> DataFrame:
    """Read CSV-like files; every column is a string unless ``infer_schema`` is on."""
    return (
        spark.read.option("header", str(header).lower())
        .option("sep", sep)
        .option("inferSchema", str(infer_schema).lower())
        .csv(path)
    )


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet", partition_by=()) -> None:
    """Save ``df`` as a table folder (Parquet by default)."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
