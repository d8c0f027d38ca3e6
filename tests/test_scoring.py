import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featurewright.operators.payloads import decode_records, parse_payloads, validate_records
from featurewright.plans import scoring, wine

FEATS = ["a", "b"]


def _decode(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "request_id long, payload string")
    parsed = parse_payloads(df, "payload", FEATS)
    return parsed, decode_records(parsed, FEATS, ["request_id"]).orderBy("request_id", "record").collect()


def test_decode_both_forms_and_bad_values(spark):
    # Requests made up for the test, including deliberately malformed ones.
    payloads = [
        '{"columns": ["b", "a", "zz"], "data": [[1.5, 2, 9], [null, "x", 1]]}',
        '{"inputs": {"a": [1, 2], "b": [3, "4"]}}',
        '{"inputs": {"a": [1, 2], "b": [3]}}',
        '{"columns": ["a"], "data": [[1]',
        None,
        '[1, 2]',
    ]
    parsed, rows = _decode(spark, payloads)
    got = [(r.request_id, r.record, r.a, r.b, r.bad_values) for r in rows]
    assert got == [
        (0, 0, 2.0, 1.5, 0),
        (0, 1, None, None, 1),
        (1, 0, 1.0, 3.0, 0),
        (1, 1, 2.0, None, 1),
    ]
    bad = sorted(r.request_id for r in parsed.where(F.col("_form").isNull()).collect())
    assert bad == [2, 3, 4, 5]


def test_validate_counts(spark):
    # Requests made up for the test.
    payloads = ['{"columns": ["a"], "data": [[1.5], [null], ["q"]]}', '{"inputs": {"a": [2], "b": [0.5]}}']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "request_id long, payload string")
    out = {r.column: r for r in validate_records(parse_payloads(df, "payload", FEATS), [("a", "double"), ("b", "int")]).collect()}
    assert out["a"].records == 4 and out["a"].requests_missing == 0
    assert out["a"].null_values == 1 and out["a"].bad_values == 1
    assert out["b"].requests_missing == 1 and out["b"].bad_values == 1


def test_payloads_round_trip(spark, sf001):
    enc = scoring.scoring_payload_encode(spark, sf001).collect()
    prepared = wine.prepared_wines(spark, sf001).select(*scoring.FEATURES).collect()
    n = len(prepared)
    assert len(enc) == math.ceil(n / 100)
    assert sorted(r.batch_id for r in enc) == list(range(len(enc)))
    assert sum(1 for r in enc if r.rows != 100) <= 1

    def norm(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)

    decoded = Counter()
    for r in enc:
        body = json.loads(r.payload)
        assert body["columns"] == list(scoring.FEATURES) and len(body["data"]) == r.rows
        for rec in body["data"]:
            decoded[tuple(norm(v) for v in rec)] += 1
    assert decoded == Counter(tuple(norm(v) for v in row) for row in prepared)


def test_decode_real_log(spark, sf001):
    rows = scoring.scoring_request_decode(spark, sf001)
    assert rows.columns[:3] == ["request_id", "record", "received_at"]
    assert rows.count() > 0
    assert rows.groupBy("request_id", "record").count().where("count > 1").count() == 0



@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_matches_reference_sql(spark, request, which):
    from featurewright.plans.oracle import reference_sql
    from tests.compare import assert_same_rows

    d = request.getfixturevalue(which)
    assert_same_rows(scoring.scoring_request_decode(spark, d), reference_sql("decoded_scoring_records"), d)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validation_matches_reference_sql(spark, request, which):
    from featurewright.plans.oracle import reference_sql
    from tests.compare import assert_same_rows

    d = request.getfixturevalue(which)
    assert_same_rows(scoring.scoring_input_validate(spark, d), reference_sql("scoring_signature_checks"), d)


def test_drift_compares_each_month_with_the_training_values(spark, sf001):
    found = scoring.scoring_feature_drift(spark, sf001).collect()
    records = scoring.scoring_request_decode(spark, sf001).selectExpr("date_format(received_at, 'yyyy-MM') m").groupBy("m").count().collect()
    assert {(r.month, r.feature): r.records for r in found} == {(r.m, f): r["count"] for r in records for f in scoring.FEATURES}
    assert all(r.missing <= r.records and (r.distance is None or 0 <= r.distance <= 1) for r in found)


def test_served_numbers(spark):
    # Responses made up for the test, including deliberately malformed ones.
    texts = ['[0.5, 1, "0.25", null, 1e-3]', "[]", '{"a": 1}', "[0.5", None, "oops"]
    found = [r.n for r in spark.createDataFrame([(t,) for t in texts], "t string").select(scoring.served_numbers(F.col("t")).alias("n")).collect()]
    assert found[0] == [0.5, 1.0, None, None, 1e-3] and found[1] == [] and found[2:] == [None] * 4


def test_served_predictions_meet_the_model(spark, sf001):
    rows = scoring.served_prediction_agreement(spark, sf001).collect()
    assert rows and all(0 <= r.model_prediction <= 1 for r in rows)
    assert any(r.served_prediction is not None for r in rows)
    assert all((r.difference is None) == (r.served_prediction is None) for r in rows)
