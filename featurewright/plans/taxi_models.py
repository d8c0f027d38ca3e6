"""Taxi fare model jobs: train a boosted-tree fare regressor on looked-up
window features, register it, and batch-score trips with the latest version
by repeating its feature lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.models.bundle import ModelBundle, signature_of
from featurewright.models.registry import ModelRegistry
from featurewright.models.tracking import RunLog
from featurewright.models.training import gbt_regressor_pipeline, numeric_inputs, rmse
from featurewright.operators.lookup import TrainingSetRecipe, lookup_features
from featurewright.operators.sampling import hash_split
from featurewright.plans import taxi_features as tf
from featurewright.session import run_dir

MODEL_NAME = "taxi_fare_regressor"
FEATURES = ("trip_distance", "pickup_zip", "dropoff_zip") + tf.PICKUP_FEATURES + tf.DROPOFF_FEATURES
LABEL = "fare_amount"
SPLIT_SEED = 123
PARAMS = {"max_iter": 100, "max_depth": 5, "max_bins": 1024}


def labeled_rows(training: DataFrame) -> DataFrame:
    rows = training.where(F.col(LABEL).isNotNull() & ~F.isnan(LABEL))
    return hash_split(numeric_inputs(rows, FEATURES), ["trip_id"], [0.75, 0.25], ["train", "test"], SPLIT_SEED)


def train_fare_model(
    spark: SparkSession, training: DataFrame, recipe: TrainingSetRecipe, root: str
) -> tuple[ModelBundle, DataFrame, str]:
    """Fit, evaluate, save, register and log the fare model; returns (bundle, report, model path)."""
    rows = labeled_rows(training).cache()
    train = rows.where(F.col("split") == "train")
    model = gbt_regressor_pipeline(list(FEATURES), LABEL, **PARAMS).fit(train)
    mean_fare = train.agg(F.avg(LABEL)).first()[0]
    scored = model.transform(rows)
    report = (
        scored.groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            rmse(F.col(LABEL), F.col("prediction")).alias("rmse"),
            rmse(F.col(LABEL), F.lit(mean_fare)).alias("baseline_rmse"),
        )
        .collect()
    )
    bundle = ModelBundle(
        model,
        {
            "features": list(FEATURES),
            "label": LABEL,
            "signature": signature_of(rows, FEATURES),
            "recipe": recipe.to_json(),
        },
    )
    runs = RunLog(spark, f"{root}/tracking")
    run_id = runs.new_run_id()
    path = bundle.save(spark, runs.artifact_dir(run_id))
    metrics = {f"{r['split']}_rmse": r["rmse"] for r in report}
    metrics.update({f"{r['split']}_baseline_rmse": r["baseline_rmse"] for r in report})
    runs.log(run_id, params=PARAMS, metrics=metrics, tags={"model_family": "gbt_regressor"})
    ModelRegistry(spark, f"{root}/registry").register(MODEL_NAME, path, run_id)
    rows.unpersist()
    out = spark.createDataFrame(
        [(r["split"], r["rows"], r["rmse"], r["baseline_rmse"]) for r in report],
        "split string, rows bigint, rmse double, baseline_rmse double",
    )
    return bundle, out, path


def fare_regressor_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the fare training set (75/25 split by trip id) and report RMSE per split."""
    root = run_dir(spark, "fare_regressor_train")
    pickup, dropoff = tf.build_all_trip_tables(spark, data_dir, root)
    training, recipe = tf.fare_training_rows(spark, data_dir, pickup, dropoff)
    return train_fare_model(spark, training, recipe, root)[1]


SCORE_COLUMNS = (
    "trip_id", "predicted_fare_amount", "fare_amount", "trip_distance", "pickup_zip", "dropoff_zip",
    "rounded_pickup_datetime", "rounded_dropoff_datetime",
) + tf.PICKUP_FEATURES + tf.DROPOFF_FEATURES


def score_trips(spark: SparkSession, bundle: ModelBundle, trips: DataFrame) -> DataFrame:
    """Repeat the model's lookups on ``trips`` (with rounded times) and append the rounded prediction.

    The prediction is rounded half-up to 2 decimals; looked-up features keep
    their table types in the output.
    """
    recipe = TrainingSetRecipe.from_json(bundle.manifest["recipe"])
    features = lookup_features(spark, trips, recipe.lookups)
    kept = {f: features.schema[f].dataType for f in FEATURES}
    scored = bundle.model.transform(numeric_inputs(features, FEATURES))
    return scored.select(
        "trip_id",
        F.round(F.col("prediction"), 2).alias("predicted_fare_amount"),
        F.col("prediction").alias("raw_prediction"),
        LABEL,
        *[F.col(f).cast(kept[f]).alias(f) for f in ("trip_distance", "pickup_zip", "dropoff_zip")],
        "rounded_pickup_datetime",
        "rounded_dropoff_datetime",
        *[F.col(f).cast(kept[f]).alias(f) for f in tf.PICKUP_FEATURES + tf.DROPOFF_FEATURES],
    )


def scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips with the rounded lookup times the fare model's recipe keys on."""
    return tf.rounded_trips(spark, data_dir, "up").drop("tpep_pickup_datetime", "tpep_dropoff_datetime")


def score_with_latest(spark: SparkSession, data_dir: str, registry: ModelRegistry, out_path: str) -> DataFrame:
    """Resolve the latest registered fare model, score every trip, write and return the scores."""
    bundle = ModelBundle.load(spark, registry.latest_source(MODEL_NAME))
    score_trips(spark, bundle, scoring_input(spark, data_dir)).drop("raw_prediction").write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def fare_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a fare model over all trips' features, then score every trip with the latest version."""
    root = run_dir(spark, "fare_batch_score")
    pickup, dropoff = tf.build_all_trip_tables(spark, data_dir, root)
    training, recipe = tf.fare_training_rows(spark, data_dir, pickup, dropoff)
    train_fare_model(spark, training, recipe, root)
    return score_with_latest(spark, data_dir, ModelRegistry(spark, f"{root}/registry"), f"{root}/scored")


def compare_predictions(a: DataFrame, b: DataFrame, key: str, col: str) -> DataFrame:
    """Rows compared, exact mismatches (NULL-safe) and keys scored on one side only."""
    joined = a.select(key, F.col(col).alias("_a"), F.lit(1).alias("_in_a")).join(
        b.select(key, F.col(col).alias("_b"), F.lit(1).alias("_in_b")), key, "full"
    )
    both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    return joined.agg(
        F.count(F.lit(1)).cast("long").alias("rows_compared"),
        F.count(F.when(both & ~F.col("_a").eqNullSafe(F.col("_b")), 1)).cast("long").alias("mismatches"),
        F.count(F.when(~both, 1)).cast("long").alias("only_one_side"),
    )


def fare_score_reload_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all trips with the fitted fare model and with its saved-and-loaded copy; count disagreements."""
    root = run_dir(spark, "fare_score_reload_agreement")
    pickup, dropoff = tf.build_all_trip_tables(spark, data_dir, root)
    training, recipe = tf.fare_training_rows(spark, data_dir, pickup, dropoff)
    bundle, _, path = train_fare_model(spark, training, recipe, root)
    trips = scoring_input(spark, data_dir)
    held = score_trips(spark, bundle, trips)
    loaded = score_trips(spark, ModelBundle.load(spark, path), trips)
    return compare_predictions(held, loaded, "trip_id", "raw_prediction")


def taxi_fare_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """January tables, February merge, training set, model training and registration, batch scoring."""
    root = run_dir(spark, "taxi_fare_end_to_end")
    pickup, dropoff = tf.build_january_tables(spark, data_dir, root)
    tf.write_features(spark, pickup, tf.pickup_features_between(spark, data_dir, *tf.FEBRUARY), mode="merge")
    tf.write_features(spark, dropoff, tf.dropoff_features_between(spark, data_dir, *tf.FEBRUARY), mode="merge")
    training, recipe = tf.fare_training_rows(spark, data_dir, pickup, dropoff)
    train_fare_model(spark, training, recipe, root)
    return score_with_latest(spark, data_dir, ModelRegistry(spark, f"{root}/registry"), f"{root}/scored")
