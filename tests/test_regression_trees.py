import numpy as np
import pytest

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from featurewright.models.regression_trees import RegressionTreesModel, boost_regression, predict
from featurewright.models.training import gbt_regressor_pipeline

COLUMNS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def points(spark):
    draw = np.random.default_rng(2)
    rows = draw.integers(-5, 6, (600, 3)).astype(float)
    label = rows[:, 0] * 2 + (rows[:, 1] > 2) * rows[:, 2] + draw.normal(0, 1, 600)
    return spark.createDataFrame([(*map(float, r), float(y)) for r, y in zip(rows, label, strict=True)], "a double, b double, c double, y double").repartition(5).cache()


def plain_boosting(x, y, rounds, depth, step):
    """Boosted trees by trying every value of every column, one node at a time."""
    total = np.zeros(len(y))

    def grow(inside, depth, rest, share):
        best = (1e-9, None)
        for column in range(x.shape[1]) if depth else ():
            for cut in np.unique(x[inside, column])[:-1]:
                sides = [inside & (x[:, column] <= cut), inside & (x[:, column] > cut)]
                gain = sum(rest[s].sum() ** 2 / s.sum() for s in sides) - rest[inside].sum() ** 2 / inside.sum()
                best = max(best, (gain, sides), key=lambda b: b[0] + 1e-9 * (b[1] is None))
        if best[1] is None:
            total[inside] += share * rest[inside].mean()
            return
        for side in best[1]:
            grow(side, depth - 1, rest, share)

    for number in range(rounds):
        grow(np.ones(len(y), bool), depth, y - total, step if number else 1.0)
    return total


@pytest.mark.parametrize("task_rows", [1000, 100])
def test_trees_match_plain_boosting_in_one_task_and_in_many(points, task_rows):
    trees = boost_regression(points, COLUMNS, "y", rounds=3, depth=3, step=0.5, bins=256, task_rows=task_rows)
    table = points.toPandas()
    x, y = table[COLUMNS].to_numpy(), table["y"].to_numpy()
    assert np.allclose(predict(trees, x.T), plain_boosting(x, y, 3, 3, 0.5), atol=1e-9)


def test_a_node_of_equal_rows_is_not_split(spark):
    alike = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "a double, y double")
    trees = boost_regression(alike, ["a"], "y", rounds=2, depth=2, step=0.1, bins=8)
    assert predict(trees, np.array([[-9.0, 1.0, 9.0]])).tolist() == [3.0, 3.0, 3.0]


def test_training_does_not_take_jobs_for_each_tree(spark, points):
    """A table that fits one task is trained there, however many trees are asked for."""
    jobs = []
    for rounds in (2, 40):
        spark.sparkContext.setJobGroup(f"trees-{rounds}", "count the jobs of one training")
        gbt_regressor_pipeline(COLUMNS, "y", max_iter=rounds).fit(points)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"trees-{rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_saved_trees_fill_missing_values_and_score_alike(points, tmp_path):
    holes = points.withColumn("a", F.when(F.col("a") != 3, F.col("a")))
    model = gbt_regressor_pipeline(COLUMNS, "y", max_iter=4).fit(holes)
    model.save(str(tmp_path / "m"))
    loaded = PipelineModel.load(str(tmp_path / "m"))
    assert isinstance(loaded.stages[-1], RegressionTreesModel)
    held = model.transform(holes).withColumnRenamed("prediction", "held")
    assert loaded.transform(held).where("held is null or held <> prediction").count() == 0
