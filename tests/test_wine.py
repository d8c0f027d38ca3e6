import math

import pytest
from pyspark.sql import functions as F
from featurewright.plans import wine
from featurewright.plans.oracle import reference_sql
from tests.compare import assert_same_rows

CASES = [
    ("wine_labeled_union", "labeled_wines"),
    ("wine_missing_report", "wine_missing_values"),
    ("wine_quality_histogram", "wine_histograms"),
    ("wine_box_stats", "wine_box_plot_numbers"),
    ("wine_alcohol_auc", "alcohol_auc_by_colour"),
]


@pytest.mark.parametrize("job, sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_wine_jobs_match_reference_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(getattr(wine, job)(spark, d), reference_sql(sql), d)


def test_split_is_partition_independent_and_keeps_repeats_together(spark, sf001):
    a = wine.wine_train_test_split(spark, sf001)
    b = wine.split_wines(wine.prepared_wines(spark, sf001).repartition(7))
    cols = list(wine.PREPARED_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    per_row = a.groupBy(*cols).agg(F.countDistinct("split").alias("k"))
    assert per_row.where("k > 1").count() == 0
    distinct = a.select(*cols).distinct().count()
    share = a.where("split = 'train'").count() / a.count()
    assert abs(share - 0.75) <= 3 / math.sqrt(distinct)
    assert a.count() == wine.prepared_wines(spark, sf001).count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_split_matches_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(wine.wine_train_test_split(spark, d), reference_sql("wine_split_by_row_hash"), d)
