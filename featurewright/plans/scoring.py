"""Wine scoring-log jobs: decode logged requests, validate them against the
model's input signature, and encode prepared rows as request payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.time import month_id
from featurewright.models.training import positive_probability
from featurewright.operators.distance import distribution_distance
from featurewright.operators.order import materialize
from featurewright.operators.payloads import (
    decode_records,
    encode_split_payloads,
    parse_payloads,
    undecodable,
    validate_records,
)
from featurewright.plans import wine
from featurewright.session import read_table, run_dir

FEATURES = wine.FEATURES


def input_signature(prepared: DataFrame) -> list[tuple[str, str]]:
    """``(name, Spark type name)`` of the model's input columns, from training rows."""
    return [(f, prepared.schema[f].dataType.simpleString()) for f in FEATURES]


def decode_scoring_log(spark: SparkSession, requests: DataFrame, quarantine_path: str, records_path: str) -> DataFrame:
    """Write decoded records to ``records_path`` and undecodable requests to ``quarantine_path``.

    Payloads are parsed once; the parsed requests are kept in memory for the
    two writes.  Returns the records read back.
    """
    parsed = parse_payloads(requests, "payload", FEATURES).persist()
    try:
        undecodable(parsed, ["request_id", "payload"]).write.mode("overwrite").parquet(quarantine_path)
        records = decode_records(parsed, FEATURES, ["request_id", "received_at"]).select(
            "request_id", "record", "received_at", *FEATURES, "bad_values"
        )
        records.write.mode("overwrite").parquet(records_path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(records_path)


def scoring_request_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged wine scoring requests decoded to one typed row per record."""
    root = run_dir(spark, "scoring_request_decode")
    requests = read_table(spark, data_dir, "scoring_requests")
    return decode_scoring_log(spark, requests, f"{root}/quarantine", f"{root}/records")


def scoring_input_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signature column of the wine model: missing columns, JSON nulls and misfit values."""
    root = run_dir(spark, "scoring_input_validate")
    prepared = wine.prepared_wines(spark, data_dir)
    signature = input_signature(prepared)
    spark.createDataFrame(signature, "column string, type string").coalesce(1).write.json(f"{root}/signature")
    parsed = parse_payloads(read_table(spark, data_dir, "scoring_requests"), "payload", FEATURES).persist()
    try:
        # One row per signature column: parse once for both counting branches.
        report = validate_records(parsed, signature)
        rows = report.collect()
    finally:
        parsed.unpersist()
    return spark.createDataFrame(rows, report.schema)


def scoring_payload_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared wine rows as split-form scoring payloads of at most 100 records."""
    prepared = wine.prepared_wines(spark, data_dir)
    return encode_split_payloads(spark, prepared, list(FEATURES), 100)


def _long_values(rows: DataFrame, *keys: str) -> DataFrame:
    """``(keys, feature, value)`` for each of the model's features; NaN becomes NULL."""
    cells = [F.struct(F.lit(f).alias("feature"), F.nanvl(F.col(f).cast("double"), F.lit(None)).alias("value")) for f in FEATURES]
    return rows.select(*keys, F.inline(F.array(*cells)))


def feature_drift(records: DataFrame, training: DataFrame) -> DataFrame:
    """Per ``month`` and feature: missing values, means, and the distance of served values from training values."""
    served, trained = _long_values(records, "month"), _long_values(training)
    per_month = served.groupBy("month", "feature").agg(
        F.count("*").alias("records"), F.count_if(F.col("value").isNull()).alias("missing"), F.avg("value").alias("served_mean")
    )
    means = trained.groupBy("feature").agg(F.avg("value").alias("training_mean"))
    distance = distribution_distance(served, trained, ["month"], "feature", "value")
    return per_month.join(means, "feature", "left").join(distance, ["month", "feature"], "left").select(
        "month", "feature", "records", "missing", "served_mean", "training_mean", "distance"
    )


def scoring_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values sent for scoring in each month have moved from the wine model's training data."""
    records = scoring_request_decode(spark, data_dir).withColumn("month", month_id("received_at"))
    return feature_drift(records, wine.wine_labeled_union(spark, data_dir))


def served_numbers(response: Column) -> Column:
    """The elements of a JSON list as doubles, NULL where one is no number; NULL for anything but a list."""
    number = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
    elements = F.from_json(response, "array<variant>")
    return F.transform(elements, lambda e: F.when(F.schema_of_variant(e).rlike(number), F.try_variant_get(e, "$", "double")))


def served_prediction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that the Production endpoint answered, with the served prediction and the model's own."""
    from featurewright.models.bundle import ModelBundle
    from featurewright.plans.wine_models import MODEL_NAME, production_registry

    root = run_dir(spark, "served_prediction_agreement")
    registry = production_registry(spark, data_dir, root)
    model = ModelBundle.load(spark, registry.production_source(MODEL_NAME)).model
    answered = read_table(spark, data_dir, "scoring_requests").where("endpoint = 'wine_quality/Production' and status_code = 200")
    records = decode_records(parse_payloads(answered, "payload", FEATURES), FEATURES, ["request_id", "response"])
    served = F.try_element_at(served_numbers(F.col("response")), F.col("record") + 1)
    rows = records.select("request_id", "record", served.alias("served_prediction"), *FEATURES)
    scored = positive_probability(model, rows, "model_prediction").select(
        "request_id", "record", "served_prediction", "model_prediction",
        F.abs(F.col("served_prediction") - F.col("model_prediction")).alias("difference"),
    )
    return materialize(spark, scored, "served_prediction_agreement")
