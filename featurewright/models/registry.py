"""Model registry kept as an append-only event log.

Each event is ``(event_id, model_name, version, action, stage, ts)``: action
``register`` creates a version (stage ``None``), ``transition`` moves it to a
stage.  A version's current stage is the stage of its latest event (by ``ts``,
ties to the larger ``event_id``); stage text is compared trimmed and
case-insensitively.  A second table maps ``(model_name, version)`` to the saved
model's folder.  Both are Parquet folders that only ever get new files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from featurewright.operators.order import global_position
from featurewright.session import path_exists

# The registry's stages in their canonical spelling.
STAGES = ("None", "Staging", "Production", "Archived")

EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("model_name", StringType()),
        StructField("version", IntegerType()),
        StructField("action", StringType()),
        StructField("stage", StringType()),
        StructField("ts", TimestampType()),
    ]
)
SOURCE_SCHEMA = StructType(
    [
        StructField("model_name", StringType()),
        StructField("version", IntegerType()),
        StructField("run_id", StringType()),
        StructField("source", StringType()),
    ]
)


def canonical_stage(stage) -> Column:
    """Trimmed, case-insensitive stage text in its canonical form (else as trimmed)."""
    s = F.lower(F.trim(F.col(stage) if isinstance(stage, str) else stage))
    out = F.trim(F.col(stage) if isinstance(stage, str) else stage)
    for name in STAGES:
        out = F.when(s == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def current_stages(events: DataFrame) -> DataFrame:
    """One row per (model_name, version): its current canonical stage and last event time."""
    return events.groupBy("model_name", "version").agg(
        F.max_by(canonical_stage("stage"), F.struct("ts", "event_id")).alias("stage"),
        F.max("ts").alias("last_ts"),
    )


def resolve_versions(events: DataFrame) -> DataFrame:
    """Per model: latest version, versions now in Production and Staging, archived count."""
    cur = current_stages(events)
    return cur.groupBy("model_name").agg(
        F.coalesce(F.max("version"), F.lit(1)).cast("int").alias("latest_version"),
        F.max(F.when(F.col("stage") == "Production", F.col("version"))).cast("int").alias("production_version"),
        F.max(F.when(F.col("stage") == "Staging", F.col("version"))).cast("int").alias("staging_version"),
        F.count(F.when(F.col("stage") == "Archived", 1)).cast("long").alias("archived"),
    )


def promotion_events(events: DataFrame) -> DataFrame:
    """Transitions that put each model's newest version in Production and archive the old one.

    Returns ``(model_name, version, action, stage, ts)`` rows, ``ts`` one second
    after the model's last event.  Empty when every model already has its newest
    version in Production, so applying it twice appends nothing.
    """
    cur = current_stages(events)
    per_model = cur.groupBy("model_name").agg(
        F.max("version").alias("new"),
        F.max(F.when(F.col("stage") == "Production", F.col("version"))).alias("old"),
        F.max_by("stage", "version").alias("new_stage"),
        F.max("last_ts").alias("last_ts"),
    )
    ts = F.col("last_ts") + F.expr("INTERVAL 1 SECOND")
    archive = per_model.where(F.col("old").isNotNull() & (F.col("old") != F.col("new"))).select(
        "model_name", F.col("old").alias("version"), F.lit("Archived").alias("stage"), ts.alias("ts")
    )
    promote = per_model.where(F.col("new_stage") != "Production").select(
        "model_name", F.col("new").alias("version"), F.lit("Production").alias("stage"), ts.alias("ts")
    )
    return archive.unionByName(promote).select(
        "model_name", F.col("version").cast("int"), F.lit("transition").alias("action"), "stage", "ts"
    )


def with_event_ids(events: DataFrame, new: DataFrame) -> DataFrame:
    """Number new events after the log's largest event id, in (model, version, stage) order."""
    top = events.agg(F.max("event_id").alias("m")).first()["m"] or 0
    numbered = global_position(new.sparkSession, new, ["model_name", "version", "stage"], "event_id")
    return numbered.withColumn("event_id", F.col("event_id") + F.lit(top + 1))


class ModelRegistry:
    """Registry stored in ``root``: ``events`` and ``sources`` Parquet folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def events_path(self) -> str:
        return f"{self.root}/events"

    @property
    def sources_path(self) -> str:
        return f"{self.root}/sources"

    def events(self) -> DataFrame:
        if not path_exists(self.spark, self.events_path):
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self.events_path)

    def sources(self) -> DataFrame:
        if not path_exists(self.spark, self.sources_path):
            return self.spark.createDataFrame([], SOURCE_SCHEMA)
        return self.spark.read.schema(SOURCE_SCHEMA).parquet(self.sources_path)

    def append(self, new: DataFrame) -> DataFrame:
        """Append ``(model_name, version, action, stage, ts)`` rows with fresh event ids."""
        numbered = with_event_ids(self.events(), new).select(*[f.name for f in EVENT_SCHEMA.fields])
        numbered.write.mode("append").parquet(self.events_path)
        return numbered

    def register(self, model_name: str, source: str, run_id: str = "") -> int:
        """Add a new version of ``model_name`` stored at ``source``; returns its number."""
        latest = self.events().where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
        version = (latest or 0) + 1
        now = dt.datetime.now(dt.timezone.utc)
        ev = self.spark.createDataFrame(
            [(model_name, version, "register", "None", now)],
            "model_name string, version int, action string, stage string, ts timestamp",
        )
        self.append(ev)
        self.spark.createDataFrame([(model_name, version, run_id, source)], SOURCE_SCHEMA).write.mode(
            "append"
        ).parquet(self.sources_path)
        return version

    def transition(self, model_name: str, version: int, stage: str) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        ev = self.spark.createDataFrame(
            [(model_name, version, "transition", stage, now)],
            "model_name string, version int, action string, stage string, ts timestamp",
        )
        self.append(ev)

    def promote_latest(self) -> DataFrame:
        """Apply ``promotion_events`` to the log; returns the appended events."""
        return self.append(promotion_events(self.events()))

    def resolve(self, model_name: str) -> dict:
        row = resolve_versions(self.events().where(F.col("model_name") == model_name)).first()
        return row.asDict() if row else {"latest_version": None, "production_version": None}

    def source(self, model_name: str, version: int) -> str:
        row = (
            self.sources()
            .where((F.col("model_name") == model_name) & (F.col("version") == version))
            .select("source")
            .first()
        )
        if row is None:
            raise LookupError(f"no saved model for {model_name} version {version}")
        return row["source"]

    def latest_source(self, model_name: str) -> str:
        info = self.resolve(model_name)
        if info.get("latest_version") is None:
            raise LookupError(f"model {model_name} has no versions")
        return self.source(model_name, info["latest_version"])

    def production_source(self, model_name: str) -> str:
        info = self.resolve(model_name)
        if info.get("production_version") is None:
            raise LookupError(f"model {model_name} has no version in Production")
        return self.source(model_name, info["production_version"])
