"""A saved model: a fitted Spark ML pipeline plus a JSON manifest.

The manifest records what scoring needs besides the pipeline: the input
signature (column names and types), the feature columns and, for models
trained on looked-up features, the lookup recipe.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from featurewright.session import read_text, write_text


@dataclass
class ModelBundle:
    model: PipelineModel
    manifest: dict = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> str:
        self.model.write().overwrite().save(f"{path}/pipeline")
        write_text(spark, f"{path}/manifest.json", json.dumps(self.manifest, indent=2))
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ModelBundle":
        return ModelBundle(PipelineModel.load(f"{path}/pipeline"), json.loads(read_text(spark, f"{path}/manifest.json")))


def signature_of(df: DataFrame, columns) -> list[dict]:
    """Input signature: name and Spark type of each model input column."""
    return [{"name": c, "type": df.schema[c].dataType.simpleString()} for c in columns]
