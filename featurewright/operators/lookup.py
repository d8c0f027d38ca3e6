"""Feature lookups: attach feature-table columns to rows by key.

A lookup names a feature table, the features wanted and the input columns
that act as its key (matched to the table's primary keys by position).  Rows
without a matching feature row keep their place with NULL features, as do rows
with a NULL key.  Lookups against the same table with the same key are served
by one join.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.sources.feature_table import FeatureTable, load_feature_table, read_features


@dataclass(frozen=True)
class FeatureLookup:
    table_path: str
    feature_names: tuple[str, ...]
    lookup_key: tuple[str, ...]

    def to_dict(self) -> dict:
        return {
            "table_path": self.table_path,
            "feature_names": list(self.feature_names),
            "lookup_key": list(self.lookup_key),
        }

    @staticmethod
    def from_dict(d: dict) -> "FeatureLookup":
        return FeatureLookup(d["table_path"], tuple(d["feature_names"]), tuple(d["lookup_key"]))


def lookup_features(spark: SparkSession, df: DataFrame, lookups: Sequence[FeatureLookup]) -> DataFrame:
    """Left-join the looked-up features onto ``df``; one join per (table, key)."""
    grouped: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for lk in lookups:
        names = grouped.setdefault((lk.table_path, tuple(lk.lookup_key)), [])
        names.extend(n for n in lk.feature_names if n not in names)
    out = df
    for (path, key), names in grouped.items():
        table: FeatureTable = load_feature_table(spark, path)
        if len(key) != len(table.primary_keys):
            raise ValueError(f"lookup key {key} does not match primary keys {table.primary_keys}")
        clash = [n for n in names if n in out.columns]
        if clash:
            raise ValueError(f"features {clash} already exist on the input rows")
        side = read_features(spark, table).select(
            *[F.col(pk).alias(f"_lk_{i}") for i, pk in enumerate(table.primary_keys)],
            *[F.col(n) for n in names],
        )
        cond = None
        for i, k in enumerate(key):
            c = out[k] == side[f"_lk_{i}"]
            cond = c if cond is None else cond & c
        out = out.join(side, on=cond, how="left").drop(*[f"_lk_{i}" for i in range(len(key))])
    return out


@dataclass(frozen=True)
class TrainingSetRecipe:
    """How a training set was made, kept with a model so scoring repeats it."""

    lookups: tuple[FeatureLookup, ...]
    label: str | None
    exclude_columns: tuple[str, ...]

    def to_json(self) -> str:
        return json.dumps(
            {
                "lookups": [lk.to_dict() for lk in self.lookups],
                "label": self.label,
                "exclude_columns": list(self.exclude_columns),
            }
        )

    @staticmethod
    def from_json(text: str) -> "TrainingSetRecipe":
        d = json.loads(text)
        return TrainingSetRecipe(
            tuple(FeatureLookup.from_dict(x) for x in d["lookups"]), d["label"], tuple(d["exclude_columns"])
        )


def training_set(
    spark: SparkSession,
    df: DataFrame,
    lookups: Sequence[FeatureLookup],
    label: str | None,
    exclude_columns: Sequence[str] = (),
) -> tuple[DataFrame, TrainingSetRecipe]:
    """Input rows plus looked-up features, minus ``exclude_columns`` (dropped after the joins)."""
    joined = lookup_features(spark, df, lookups)
    recipe = TrainingSetRecipe(tuple(lookups), label, tuple(exclude_columns))
    return joined.drop(*exclude_columns), recipe
