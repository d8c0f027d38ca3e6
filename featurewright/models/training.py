"""Estimator pipelines for the jobs' models (Spark ML; fitting runs on executors)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.models.regression_trees import RegressionTrees


def numeric_inputs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Feature columns cast to double (NaN stays NaN, NULL stays NULL)."""
    return df.withColumns({f: F.col(f).cast("double") for f in features})


def imputed_assembler(features: Sequence[str]) -> list:
    """Mean imputation fitted on training rows, then one feature vector."""
    filled = [f"_filled_{f}" for f in features]
    return [
        Imputer(inputCols=list(features), outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="features", handleInvalid="keep"),
    ]


def gbt_regressor_pipeline(features, label, max_iter=100, max_depth=5, step_size=0.1, max_bins=32) -> Pipeline:
    """Squared-error boosted trees; depth 5 gives up to 32 leaves per tree.

    ``max_bins`` is the number of split candidates per feature; more bins let
    trees isolate rare extreme values (such as absurd fares) at the cost of
    larger per-node histograms.
    """
    imputer = imputed_assembler(features)[0]
    trees = RegressionTrees(imputer.getOutputCols(), label, rounds=max_iter, depth=max_depth, step=step_size, bins=max_bins)
    return Pipeline(stages=[imputer, trees])


def forest_classifier_pipeline(features, label, n_trees=10, seed=0, max_depth=10) -> Pipeline:
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=n_trees, seed=seed, maxDepth=max_depth)
    return Pipeline(stages=imputed_assembler(features) + [rf])


def gbt_classifier_pipeline(features, label, max_iter=100, max_depth=5, seed=0, step_size=0.1, **extra) -> Pipeline:
    gbt = GBTClassifier(
        featuresCol="features", labelCol=label, maxIter=max_iter, maxDepth=max_depth, seed=seed, stepSize=step_size, **extra
    )
    return Pipeline(stages=imputed_assembler(features) + [gbt])


def logistic_pipeline(
    features_col: str, label: str, reg: float, elastic_net: float = 1.0, max_iter: int = 100, tol: float = 1e-4
) -> LogisticRegression:
    """Multinomial logistic regression on already-standardized features.

    Elastic-net mixing 1 is a pure L1 penalty.  ``max_iter`` and ``tol`` follow
    the usual solver defaults (100 iterations, tolerance 1e-4).
    """
    return LogisticRegression(
        featuresCol=features_col, labelCol=label, family="multinomial", regParam=reg,
        elasticNetParam=elastic_net, standardization=False, maxIter=max_iter, tol=tol,
    )


def positive_probability(model: PipelineModel, df: DataFrame, out: str = "prediction_prob") -> DataFrame:
    """Scores with the probability of class 1 in ``out``."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability")[1])


def feature_importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(input column, normalised impurity importance) of the pipeline's tree model."""
    imp = model.stages[-1].featureImportances.toArray()
    return list(zip(features, (float(x) for x in imp)))


def rmse(label: Column, prediction: Column) -> Column:
    return F.sqrt(F.avg(F.pow(label - prediction, 2)))
