import pytest
from pyspark.sql import functions as F
from featurewright.plans import housing
from featurewright.plans.oracle import reference_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "mod, job, sql",
    [
        (housing, "housing_standardize", "standardized_housing"),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_match_reference_sql(spark, request, which, mod, job, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(getattr(mod, job)(spark, d), reference_sql(sql), d)
