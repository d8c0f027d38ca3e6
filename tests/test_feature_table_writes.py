"""Merges and overwrites of keyed tables, and streaming jobs that stop and start again."""

import pytest

from featurewright.sources.feature_table import FeatureTableError, create_feature_table, load_feature_table, read_features, write_features


def rows(spark, values):
    return spark.createDataFrame(values, "id int, month string, n int")


def table(spark, path, parts):
    start = rows(spark, [(1, "a", 1), (2, "a", 2), (3, "b", 3)])
    return create_feature_table(spark, "test.moved", path, ["id"], start, parts, "made up for the test")


def held(spark, feature_table):
    return sorted((r["id"], r["month"], r["n"]) for r in read_features(spark, feature_table).collect())


@pytest.mark.parametrize("parts", [("month",), ()])
def test_merge_keeps_one_row_for_a_key_that_moves(spark, tmp_path, parts):
    found = table(spark, f"{tmp_path}/t", parts)
    write_features(spark, found, rows(spark, [(1, "b", 10)]), mode="merge")
    assert held(spark, load_feature_table(spark, f"{tmp_path}/t")) == [(1, "b", 10), (2, "a", 2), (3, "b", 3)]


@pytest.mark.parametrize("left", ["a", None, "it's"])
def test_merge_clears_a_partition_that_all_keys_leave(spark, tmp_path, left):
    start = rows(spark, [(1, left, 1), (3, "b", 3)])
    found = create_feature_table(spark, "test.emptied", f"{tmp_path}/t", ["id"], start, ("month",))
    write_features(spark, found, rows(spark, [(1, "b", 10)]), mode="merge")
    assert held(spark, found) == [(1, "b", 10), (3, "b", 3)] and spark.table("test.emptied").count() == 2


def test_merge_keeps_other_rows_without_a_partition(spark, tmp_path):
    start = rows(spark, [(1, None, 1), (2, None, 2)])
    found = create_feature_table(spark, "test.nameless", f"{tmp_path}/t", ["id"], start, ("month",))
    write_features(spark, found, rows(spark, [(1, None, 10)]), mode="merge")
    assert held(spark, found) == [(1, None, 10), (2, None, 2)]


def test_rejected_overwrite_leaves_the_table_whole(spark, tmp_path):
    found = table(spark, f"{tmp_path}/t", ("month",))
    with pytest.raises(FeatureTableError):
        write_features(spark, found, rows(spark, [(1, "a", 1), (1, "a", 2)]), mode="overwrite")
    assert len(held(spark, found)) == 3
