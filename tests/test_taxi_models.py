from pyspark.sql import functions as F

from featurewright.models.bundle import ModelBundle
from featurewright.models.registry import ModelRegistry
from featurewright.plans import taxi_models as tm
from featurewright.plans import taxi_features as tf
from featurewright.session import run_dir


def test_train_register_and_score(spark, sf001):
    root = run_dir(spark, "test_fare_model")
    pickup, dropoff = tf.build_all_trip_tables(spark, sf001, root)
    training, recipe = tf.fare_training_rows(spark, sf001, pickup, dropoff)
    bundle, report, path = tm.train_fare_model(spark, training, recipe, root)
    rep = {r.split: r for r in report.collect()}
    assert rep["test"].rmse < rep["test"].baseline_rmse
    labeled = training.where("fare_amount is not null and not isnan(fare_amount)").count()
    assert rep["train"].rows + rep["test"].rows == labeled
    reg = ModelRegistry(spark, f"{root}/registry")
    assert reg.latest_source(tm.MODEL_NAME) == path
    loaded = ModelBundle.load(spark, path)
    assert loaded.manifest["recipe"] == recipe.to_json()
    scores = tm.score_with_latest(spark, sf001, reg, f"{root}/scored")
    assert scores.columns == list(tm.SCORE_COLUMNS)
    n_trips = tf.read_trips(spark, sf001).select("trip_id").distinct().count()
    assert scores.count() == n_trips
    assert scores.where(F.col("predicted_fare_amount").isNull()).count() == 0
    again = tm.score_trips(spark, loaded, tm.scoring_input(spark, sf001).repartition(3))
    assert tm.compare_predictions(scores, again, "trip_id", "predicted_fare_amount").first().mismatches == 0
