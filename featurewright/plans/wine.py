"""Wine quality jobs: prepare the labeled table, profile it, split it, and
train, evaluate, register and batch-score quality classifiers.

The prepared table keeps every sample (repeats included) with an ``is_red``
flag and a binary ``quality`` label (1 when the quality score is 7 or more).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.numbers import present
from featurewright.operators.metrics import exact_auc
from featurewright.operators.profile import box_stats, histogram, missing_report
from featurewright.operators.sampling import hash_split
from featurewright.session import read_table, run_dir

# The eleven lab measurements, in the order of the source files.
MEASUREMENTS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "pH",
    "sulphates",
    "alcohol",
)
FEATURES = MEASUREMENTS + ("is_red",)
PREPARED_COLUMNS = MEASUREMENTS + ("quality", "is_red")
HIGH_QUALITY = 7
SPLIT_SEED = 123


def label_wines(samples: DataFrame) -> DataFrame:
    """Red and white samples with ``is_red`` and a high-quality label; other colours drop out.

    The source is two files (red, white) unioned with a flag; here both come
    from one table, so one filtered scan replaces the union of two scans.
    """
    rows = samples.where(F.col("color").isin("red", "white"))
    label = F.when(F.col("quality").isNotNull(), (F.col("quality") >= HIGH_QUALITY).cast("int"))
    return rows.select(
        *MEASUREMENTS,
        label.alias("quality"),
        (F.col("color") == "red").cast("int").alias("is_red"),
    )


def prepared_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_wines(read_table(spark, data_dir, "wine_samples"))


def write_prepared(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    prepared_wines(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*PREPARED_COLUMNS)


def wine_labeled_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared wine table, written once and read back."""
    return write_prepared(spark, data_dir, f"{run_dir(spark, 'wine_labeled_union')}/prepared")


def wine_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw wine table: how many values are missing (NULL or NaN)."""
    return missing_report(read_table(spark, data_dir, "wine_samples"))


def wine_quality_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins each for quality, alcohol and density."""
    return histogram(read_table(spark, data_dir, "wine_samples"), ["quality", "alcohol", "density"], 10)


def wine_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers per measurement and high-quality class."""
    samples = read_table(spark, data_dir, "wine_samples").where(F.col("quality").isNotNull())
    labeled = samples.withColumn("high", (F.col("quality") >= HIGH_QUALITY).cast("int"))
    return box_stats(labeled, MEASUREMENTS, "high")


def split_wines(prepared: DataFrame, weights=(0.75, 0.25), seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded train/test split on a hash of the whole row, so repeats stay together."""
    return hash_split(prepared, list(PREPARED_COLUMNS), list(weights), ["train", "test"], seed)


def wine_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with a 75/25 train/test assignment (seed 123)."""
    return split_wines(prepared_wines(spark, data_dir))


def wine_alcohol_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of alcohol as a score for high quality, overall and per colour."""
    samples = read_table(spark, data_dir, "wine_samples")
    rows = samples.where(F.col("quality").isNotNull()).select(
        F.col("color"), (F.col("quality") >= HIGH_QUALITY).cast("int").alias("label"), present("alcohol").alias("score")
    )
    subsets = rows.select(
        F.explode(
            F.array(F.lit("all"), F.when(F.col("color") == "red", "red"), F.when(F.col("color") == "white", "white"))
        ).alias("subset"),
        "label",
        "score",
    ).where(F.col("subset").isNotNull())
    aucs = exact_auc(subsets, "label", "score", ["subset"])
    every = spark.range(1).select(F.explode(F.array(F.lit("all"), F.lit("red"), F.lit("white"))).alias("subset"))
    return every.join(aucs, "subset", "left").select(
        "subset",
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        "auc",
    )
