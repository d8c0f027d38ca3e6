"""Housing value jobs: standardize block features and train neural regressors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.models.network import Network, batch_predictor, evaluate, train_epoch
from featurewright.models.registry import ModelRegistry
from featurewright.models.tracking import RunLog
from featurewright.operators.encoding import Standardizer
from featurewright.operators.order import materialize
from featurewright.operators.sampling import hash_split
from featurewright.session import read_table, read_text, run_dir, ship_package, write_text

FEATURES = ("MedInc", "HouseAge", "AveRooms", "AveBedrms", "Population", "AveOccup", "Latitude", "Longitude")
TARGET = "MedHouseVal"


def housing_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features standardized with statistics of all rows; the fit is saved."""
    blocks = read_table(spark, data_dir, "housing_blocks")
    scaler = Standardizer.fit(blocks, FEATURES)
    write_text(spark, f"{run_dir(spark, 'housing_standardize')}/standardizer.json", scaler.to_json())
    return scaler.transform(blocks, FEATURES).select("block_id", *FEATURES, TARGET)


NETWORK_SIZES = (8, 20, 20, 1)
SPLIT_SEED = 42


def split_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks without missing values, split 64/16/20 by block id into train, validation and test."""
    complete = blocks.where(F.greatest(*[F.isnan(c) | F.col(c).isNull() for c in FEATURES + (TARGET,)]) == F.lit(False))
    return hash_split(complete, ["block_id"], [0.64, 0.16, 0.2], ["train", "validation", "test"], SPLIT_SEED)


def housing_splits(spark: SparkSession, data_dir: str):
    """Complete rows split 64/16/20 by block id into train, validation and test,
    features standardized with train statistics."""
    rows = split_blocks(read_table(spark, data_dir, "housing_blocks"))
    scaler = Standardizer.fit(rows.where(F.col("split") == "train"), FEATURES)
    return scaler.transform(rows, FEATURES).select("block_id", *FEATURES, TARGET, "split"), scaler


def train_network(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    sizes=NETWORK_SIZES,
    optimizer: str = "Adam",
    learning_rate: float = 0.001,
    epochs: int = 35,
    patience: int = 3,
    batch_size: int = 32,
    seed: int = 0,
):
    """Train with early stopping on training loss; keep the weights with the best validation loss
    (without validation rows: the best training loss).

    Logs per-epoch metrics and saves the best checkpoint; returns it.
    """
    train = rows.where("split = 'train'")
    net = Network.init(sizes, seed)
    best, best_val, best_train, stale = net, float("inf"), float("inf"), 0
    runs = RunLog(spark, f"{root}/tracking")
    run_id = runs.new_run_id()
    history = []
    for epoch in range(epochs):
        net = train_epoch(train, FEATURES, TARGET, net, optimizer, learning_rate, batch_size, seed + epoch)
        scores = evaluate(rows.where("split != 'test'"), FEATURES, TARGET, "split", net)
        train_mse, val_mse = scores["train"][1], scores.get("validation", scores["train"])[1]
        history.append({"epoch": epoch, "loss": train_mse, "val_loss": val_mse})
        if val_mse < best_val:
            best, best_val = net, val_mse
        if train_mse < best_train - 1e-12:
            best_train, stale = train_mse, 0
        else:
            stale += 1
            if stale >= patience:
                break
    write_text(spark, f"{runs.artifact_dir(run_id)}/best_checkpoint.json", best.to_json())
    for h in history:
        runs.log(f"{run_id}-epoch{h['epoch']}", metrics=h, parent_run_id=run_id, tags={"run_name": "epoch"})
    runs.log(run_id, params={"sizes": list(sizes), "optimizer": optimizer, "learning_rate": learning_rate},
             metrics={"best_val_loss": best_val}, tags={"model_family": "dense_relu"})
    return best, best_val


def housing_network_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ReLU regressor (8-20-20-1) trained data-parallel; MSE and RMSE per split."""
    root = run_dir(spark, "housing_network_train")
    rows, _ = housing_splits(spark, data_dir)
    rows = rows.cache()
    best, _ = train_network(spark, rows, root)
    scores = evaluate(rows, FEATURES, TARGET, "split", best)
    rows.unpersist()
    out = [(s, scores[s][0], scores[s][1], scores[s][1] ** 0.5) for s in ("train", "validation", "test") if s in scores]
    return spark.createDataFrame(out, "split string, rows bigint, mse double, rmse double")


SWEEP_TRIALS = 30
SWEEP_EPOCHS = 10
SWEEP_SEED = 123
SWEEP_PARALLELISM = 8


def sample_network_space(trials: int, seed: int) -> list[dict]:
    """Seeded draws: two hidden widths uniform in [10, 30], learning rate exp(U[-5, 0]), optimizer."""
    from featurewright.models.tuning import Choice, ExpUniform, IntUniform, draw_trials

    space = {
        "dense_l1": IntUniform(10, 30),
        "dense_l2": IntUniform(10, 30),
        "learning_rate": ExpUniform(-5.0, 0.0),
        "optimizer": Choice(("Adadelta", "Adam")),
    }
    return draw_trials(space, trials, seed)


def housing_network_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 seeded trials of 10 epochs over widths, learning rate and optimizer; best validation loss."""
    root = run_dir(spark, "housing_network_sweep")
    rows, _ = housing_splits(spark, data_dir)
    results = sweep_network(spark, rows, root)
    return spark.createDataFrame(
        [(r["trial"], r["dense_l1"], r["dense_l2"], r["learning_rate"], r["optimizer"], r["status"], r.get("val_loss"),
          r["best"]) for r in results],
        "trial int, dense_l1 int, dense_l2 int, learning_rate double, optimizer string, status string, val_loss double, best int",
    )


def sweep_network(spark: SparkSession, rows: DataFrame, root: str) -> list[dict]:
    """Train all trials, log each as a child run, and mark the best."""
    from featurewright.models.tuning import mark_best, run_sweep

    rows = rows.cache()
    rows.count()

    def objective(p: dict) -> dict:
        _, val = train_network(
            spark, rows, f"{root}/trial{p['trial']}", sizes=(8, p["dense_l1"], p["dense_l2"], 1),
            optimizer=p["optimizer"], learning_rate=p["learning_rate"], epochs=SWEEP_EPOCHS,
            patience=SWEEP_EPOCHS, seed=p["trial"],
        )
        return {"loss": float(val), "val_loss": float(val)}

    results = run_sweep(
        sample_network_space(SWEEP_TRIALS, SWEEP_SEED), objective, SWEEP_PARALLELISM,
        RunLog(spark, f"{root}/tracking"), RunLog.new_run_id(),
    )
    rows.unpersist()
    return mark_best(results, "loss", maximize=False)


@dataclass
class HousingModel:
    """A network with the standardization of its training rows."""

    scaler: Standardizer
    network: Network

    def save(self, spark: SparkSession, path: str) -> str:
        write_text(spark, f"{path}/standardizer.json", self.scaler.to_json())
        write_text(spark, f"{path}/network.json", self.network.to_json())
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> HousingModel:
        scaler = Standardizer.from_json(read_text(spark, f"{path}/standardizer.json"))
        return HousingModel(scaler, Network.from_json(read_text(spark, f"{path}/network.json")))

    def score(self, blocks: DataFrame) -> DataFrame:
        """``blocks`` with ``prediction``, NULL where a feature is missing."""
        ship_package(blocks.sparkSession)
        ready = [self.scaler.column(f) for f in FEATURES]
        held = F.array_size(F.array_compact(F.array(*ready))) == len(FEATURES)
        value = batch_predictor(self.network)(F.array(*[F.coalesce(x, F.lit(0.0)) for x in ready]))
        return blocks.withColumn("prediction", F.when(held, value))


MODEL_NAME = "housing_value"


def housing_value_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the settings, train the best on all training blocks, register it, and value every block with it."""
    root = run_dir(spark, "housing_value_end_to_end")
    trials = sweep_network(spark, housing_splits(spark, data_dir)[0], f"{root}/sweep")
    best = next(t for t in trials if t["best"])

    blocks = read_table(spark, data_dir, "housing_blocks")
    rows = split_blocks(blocks).withColumn("split", F.when(F.col("split") == "test", "test").otherwise("train"))
    scaler = Standardizer.fit(rows.where("split = 'train'"), FEATURES)
    ready = scaler.transform(rows, FEATURES).cache()
    network, _ = train_network(
        spark, ready, f"{root}/final", sizes=(8, best["dense_l1"], best["dense_l2"], 1),
        optimizer=best["optimizer"], learning_rate=best["learning_rate"],
    )
    error = evaluate(ready, FEATURES, TARGET, "split", network)
    ready.unpersist()
    runs, run_id = RunLog(spark, f"{root}/tracking"), RunLog.new_run_id()
    path = HousingModel(scaler, network).save(spark, runs.artifact_dir(run_id))
    settings = {k: best[k] for k in ("dense_l1", "dense_l2", "learning_rate", "optimizer")}
    runs.log(run_id, params=settings, metrics={f"{s}_mse": mse for s, (_, mse) in error.items()}, tags={"run_name": MODEL_NAME})
    registry = ModelRegistry(spark, f"{root}/registry")
    registry.register(MODEL_NAME, path, run_id)
    scored = HousingModel.load(spark, registry.latest_source(MODEL_NAME)).score(blocks)
    scored = scored.join(rows.select("block_id", "split").distinct(), "block_id", "left")
    return materialize(spark, scored.select("block_id", TARGET, "split", "prediction"), "valued_blocks")
