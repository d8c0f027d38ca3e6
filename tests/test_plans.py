"""Checks on physical plans: the work stays in native operators and is distributed."""

import re

from featurewright.plans import taxi_features


def _plan(df) -> str:
    """The formatted physical plan after the query has run (adaptive plan final)."""
    df.collect()
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_window_features_are_native_and_pushed_down(spark, sf001):
    df = taxi_features.pickup_features_between(spark, sf001, *taxi_features.JANUARY)
    plan = _plan(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan and "LessThan(tpep_pickup_datetime" in plan
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans and all("payment_type" not in s for s in scans)
    assert "SortAggregate" not in plan


def test_training_set_joins_each_feature_table_once(spark, sf001):
    plan = _plan(taxi_features.fare_training_set(spark, sf001))
    final = plan.split("Initial Plan")[0].split("\n\n")[0]
    assert len(re.findall(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin)", final)) == 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
