"""Keyed, partitioned feature tables on Parquet.

A feature table is a folder of Parquet files partitioned by one or more
columns, a small metadata file (``_feature_table.json``: name, primary keys,
partition columns, description, schema) and a catalog entry so analysts can
query it by name in SQL.

Writes:

* ``create_feature_table`` writes the first version and rejects NULL or repeated
  primary keys.
* ``write_features(..., mode="merge")`` upserts by primary key: rows of the
  touched partitions are staged as ``old rows without a new key`` + ``new rows``
  and then swapped in with a dynamic partition overwrite, so partitions the new
  rows do not touch are left as they were.  Repeating a merge changes nothing.
* ``write_features(..., mode="overwrite")`` replaces every partition.

Merges are single-writer and not atomic across partitions: a failure between
two partition swaps leaves some partitions merged and others not; rerunning the
same merge repairs that, because a merge is idempotent.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurewright.session import delete_path, path_exists, read_text, write_text

METADATA_FILE = "_feature_table.json"


class FeatureTableError(ValueError):
    """Raised when rows break a feature table's key rules."""


@dataclass(frozen=True)
class FeatureTable:
    name: str
    path: str
    primary_keys: tuple[str, ...]
    partition_columns: tuple[str, ...] = ()
    description: str = ""
    schema_json: str = field(default="", repr=False)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    def to_json(self) -> str:
        return json.dumps(
            {
                "name": self.name,
                "path": self.path,
                "primary_keys": list(self.primary_keys),
                "partition_columns": list(self.partition_columns),
                "description": self.description,
                "schema": json.loads(self.schema_json),
            },
            indent=2,
        )

    @staticmethod
    def from_json(text: str) -> "FeatureTable":
        d = json.loads(text)
        return FeatureTable(
            name=d["name"],
            path=d["path"],
            primary_keys=tuple(d["primary_keys"]),
            partition_columns=tuple(d["partition_columns"]),
            description=d.get("description", ""),
            schema_json=json.dumps(d["schema"]),
        )


def key_violations(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """``(rows with a NULL key, keys that appear more than once)`` in one pass."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(any_null.cast("int")).alias("has_null"))
    row = counted.agg(
        F.coalesce(F.sum(F.when(F.col("has_null") == 1, F.col("n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when((F.col("n") > 1) & (F.col("has_null") == 0), 1)), F.lit(0)).alias("repeated"),
    ).first()
    return int(row["null_rows"]), int(row["repeated"])


def _check_keys(df: DataFrame, keys: Sequence[str], what: str) -> None:
    nulls, repeated = key_violations(df, keys)
    if nulls or repeated:
        raise FeatureTableError(
            f"{what}: {nulls} rows with a NULL primary key and {repeated} repeated keys over {list(keys)}"
        )


def _register(spark: SparkSession, table: FeatureTable) -> None:
    """(Re)create the catalog entry over the table folder and load its partitions."""
    if "." in table.name:
        db = table.name.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    quoted = ".".join(f"`{p}`" for p in table.name.split("."))
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
    parts = ", ".join(f"`{c}`" for c in table.partition_columns)
    props = {
        "primary_keys": ",".join(table.primary_keys),
        "description": table.description,
    }
    prop_sql = ", ".join(f"'{k}' = '{v.replace(chr(39), chr(39) * 2)}'" for k, v in props.items())
    spark.sql(f"DROP TABLE IF EXISTS {quoted}")
    ddl = f"CREATE TABLE {quoted} ({cols}) USING parquet"
    if parts:
        ddl += f" PARTITIONED BY ({parts})"
    desc = table.description.replace("'", "''")
    ddl += f" LOCATION '{table.path}' COMMENT '{desc}' TBLPROPERTIES ({prop_sql})"
    spark.sql(ddl)
    if parts:
        spark.sql(f"ALTER TABLE {quoted} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {quoted}")


def _write_metadata(spark: SparkSession, table: FeatureTable) -> None:
    write_text(spark, f"{table.path}/{METADATA_FILE}", table.to_json())


def create_feature_table(
    spark: SparkSession,
    name: str,
    path: str,
    primary_keys: Sequence[str],
    df: DataFrame,
    partition_columns: Sequence[str] = (),
    description: str = "",
) -> FeatureTable:
    """Create a keyed feature table at ``path`` from ``df`` and register it as ``name``.

    The rows are written once, then the keys are checked on the written files
    (reading only the key columns).  On NULL or repeated keys the written folder
    is removed and ``FeatureTableError`` is raised.
    """
    if path_exists(spark, path):
        raise FeatureTableError(f"{path} already exists; use write_features to change it")
    table = FeatureTable(
        name=name,
        path=path,
        primary_keys=tuple(primary_keys),
        partition_columns=tuple(partition_columns),
        description=description,
        schema_json=df.schema.json(),
    )
    df.write.mode("errorifexists").partitionBy(*partition_columns).parquet(path)
    try:
        _check_keys(read_features(spark, table).select(*primary_keys), primary_keys, f"feature table {name}")
    except FeatureTableError:
        delete_path(spark, path)
        raise
    _write_metadata(spark, table)
    _register(spark, table)
    return table


def load_feature_table(spark: SparkSession, path: str) -> FeatureTable:
    """The table stored at ``path``; raises ``FileNotFoundError`` if there is none."""
    meta = f"{path}/{METADATA_FILE}"
    if not path_exists(spark, meta):
        raise FileNotFoundError(f"no feature table at {path}")
    return FeatureTable.from_json(read_text(spark, meta))


def open_feature_table(spark: SparkSession, name: str, path: str, *args) -> FeatureTable:
    """The feature table at ``path``, created with the arguments of ``create_feature_table`` if there is none yet."""
    if path_exists(spark, f"{path}/{METADATA_FILE}"):
        return load_feature_table(spark, path)
    return create_feature_table(spark, name, path, *args)


def read_features(spark: SparkSession, table: FeatureTable) -> DataFrame:
    """All rows of the table, read by path with its stored schema, columns in schema order."""
    schema = table.schema
    return spark.read.schema(schema).parquet(table.path).select(*[f.name for f in schema.fields])


def _align(df: DataFrame, table: FeatureTable) -> DataFrame:
    schema = table.schema
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise FeatureTableError(f"rows lack columns {missing} of feature table {table.name}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_features(
    spark: SparkSession,
    table: FeatureTable,
    df: DataFrame,
    mode: str = "merge",
    staging_root: str | None = None,
) -> FeatureTable:
    """Upsert (``merge``) or replace (``overwrite``) the rows of a feature table."""
    df = _align(df, table)
    if mode == "overwrite":
        # Rows are checked where they are staged, so a rejected overwrite leaves the old table whole.
        staging = f"{staging_root or table.path + '_staging'}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staging)
        new = spark.read.schema(table.schema).parquet(staging)
        _check_keys(new.select(*table.primary_keys), table.primary_keys, table.name)
        (
            new.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*table.partition_columns)
            .parquet(table.path)
        )
        _write_metadata(spark, table)
        delete_path(spark, staging)
        _register(spark, table)
        return table
    if mode != "merge":
        raise ValueError(f"unknown write mode {mode!r}")

    keys = list(table.primary_keys)
    parts = list(table.partition_columns)
    staging = f"{staging_root or table.path + '_staging'}/{uuid.uuid4().hex}"
    # Stage the new rows first: the merge below reads them twice (keys and
    # partitions), and staging cuts their lineage back to the raw input.
    df.write.mode("errorifexists").parquet(f"{staging}/new")
    new = spark.read.schema(table.schema).parquet(f"{staging}/new")
    _check_keys(new.select(*keys), keys, f"merge into {table.name}")
    old = read_features(spark, table)
    if parts:
        # The touched partitions: one value per partition, bounded by the table's
        # partitioning (months), never by the row count.
        # A key that moves to another partition also touches the one that held it.
        held = old.join(new.select(*keys), on=keys, how="left_semi").select(*parts)
        touched = [tuple(r) for r in new.select(*parts).union(held).distinct().collect()]
        cond = F.lit(False)
        for values in touched:
            one = F.lit(True)
            for c, v in zip(parts, values):
                one = one & F.col(c).eqNullSafe(F.lit(v))
            cond = cond | one
        old = old.where(cond)
    merged = old.join(new.select(*keys), on=keys, how="left_anti").unionByName(new)
    if parts:
        # Few files for each partition; a large partition is still shared out over several tasks.
        merged = merged.hint("rebalance", *parts)
    merged.write.mode("errorifexists").partitionBy(*parts).parquet(f"{staging}/merged")
    staged = spark.read.schema(table.schema).parquet(f"{staging}/merged")
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(table.path)
    )
    _write_metadata(spark, table)  # overwriting a table without partitions removes it
    filled = {tuple(r) for r in staged.select(*parts).distinct().collect()} if parts else set()
    delete_path(spark, staging)
    _register(spark, table)
    for values in set(touched) - filled if parts else ():
        _clear_partition(spark, table, values)
    return table


def _clear_partition(spark: SparkSession, table: FeatureTable, values: Sequence) -> None:
    """Leave a partition without rows; overwriting with merged rows skips partitions that get none."""
    spec = ", ".join(
        f"`{c}` = NULL" if v is None else f"`{c}` = '{str(v).replace(chr(39), chr(39) * 2)}'"
        for c, v in zip(table.partition_columns, values, strict=True)
    )
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in table.schema.fields if f.name not in table.partition_columns)
    quoted = ".".join(f"`{p}`" for p in table.name.split("."))
    spark.sql(f"INSERT OVERWRITE {quoted} PARTITION ({spec}) SELECT {nothing} WHERE false")
