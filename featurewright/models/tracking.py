"""Run tracking kept as a Parquet table of runs.

A run row is ``(run_id, experiment_id, parent_run_id, start_time, end_time,
status, metrics map<string,double>, params map<string,string>, tags
map<string,string>)``; a model saved by a run lives under
``<root>/artifacts/<run_id>/``.  Queries over runs are ordinary Spark jobs on
this table (see ``featurewright.plans.runs``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from featurewright.session import path_exists

RUN_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("experiment_id", LongType()),
        StructField("parent_run_id", StringType()),
        StructField("start_time", TimestampType()),
        StructField("end_time", TimestampType()),
        StructField("status", StringType()),
        StructField("metrics", MapType(StringType(), DoubleType())),
        StructField("params", MapType(StringType(), StringType())),
        StructField("tags", MapType(StringType(), StringType())),
    ]
)


class RunLog:
    """Append-only run table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, experiment_id: int = 0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.experiment_id = experiment_id

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    def artifact_dir(self, run_id: str) -> str:
        return f"{self.root}/artifacts/{run_id}"

    @staticmethod
    def new_run_id() -> str:
        return uuid.uuid4().hex

    def log(
        self,
        run_id: str,
        params: dict | None = None,
        metrics: dict | None = None,
        tags: dict | None = None,
        parent_run_id: str | None = None,
        status: str = "FINISHED",
        start_time: dt.datetime | None = None,
    ) -> str:
        """Record one finished run (one small Parquet file)."""
        end = dt.datetime.now(dt.timezone.utc)
        row = (
            run_id,
            self.experiment_id,
            parent_run_id,
            start_time or end,
            end,
            status,
            {k: (None if v is None else float(v)) for k, v in (metrics or {}).items()},
            {k: str(v) for k, v in (params or {}).items()},
            {k: str(v) for k, v in (tags or {}).items()},
        )
        self.spark.createDataFrame([row], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(self.runs_path)
        return run_id

    def log_many(self, rows: list[tuple]) -> None:
        """Record several runs at once; rows follow ``RUN_SCHEMA``."""
        if rows:
            self.spark.createDataFrame(rows, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(self.runs_path)

    def runs(self) -> DataFrame:
        if not path_exists(self.spark, self.runs_path):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(self.runs_path)
