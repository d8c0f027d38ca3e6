import numpy as np

from featurewright.models.network import Network
from featurewright.plans import housing


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    net = Network.init([3, 4, 1], seed=2)
    x, y = rng.normal(size=(5, 3)), rng.normal(size=5)
    _, grads = net.gradients(x, y)
    flat = net.flat()
    g = np.concatenate([p.ravel() for p in grads])
    eps = 1e-6
    for i in range(0, flat.size, 3):
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        num = (net.with_flat(up).gradients(x, y)[0] - net.with_flat(down).gradients(x, y)[0]) / (2 * eps)
        assert abs(num - g[i]) < 1e-5


def test_network_beats_mean_on_test(spark, sf001):
    out = {r.split: r for r in housing.housing_network_train(spark, sf001).collect()}
    rows, _ = housing.housing_splits(spark, sf001)
    train_mean = rows.where("split = 'train'").agg({"MedHouseVal": "avg"}).first()[0]
    test = rows.where("split = 'test'").toPandas()
    base = float(np.sqrt(((test["MedHouseVal"] - train_mean) ** 2).mean()))
    assert out["test"].rmse < base


def test_sweep_draws_stay_in_space():
    draws = housing.sample_network_space(30, 123)
    assert len(draws) == 30 and draws == housing.sample_network_space(30, 123)
    for d in draws:
        assert 10 <= d["dense_l1"] <= 30 and 10 <= d["dense_l2"] <= 30
        assert 0.0067 < d["learning_rate"] <= 1.0 and d["optimizer"] in ("Adam", "Adadelta")


def test_saved_model_values_blocks_without_a_target(spark, tmp_path):
    rows = [(1, *range(8), 2.0), (2, *range(8), None), (3, *range(7), None, 1.0), (4, *range(7), float("nan"), 1.0)]
    names = ["block_id", *housing.FEATURES, housing.TARGET]
    blocks = spark.createDataFrame([(i, *[None if v is None else float(v) for v in r]) for i, *r in rows], ", ".join(f"{n} double" for n in names).replace("block_id double", "block_id int"))
    scaler = housing.Standardizer({f: 1.0 for f in housing.FEATURES}, {f: 2.0 for f in housing.FEATURES})
    model = housing.HousingModel(scaler, Network.init([8, 5, 1], seed=1))
    model.save(spark, str(tmp_path / "model"))
    found = {r.block_id: r.prediction for r in housing.HousingModel.load(spark, str(tmp_path / "model")).score(blocks).collect()}
    expected = model.network.predict((np.arange(8.0)[None] - 1) / 2)[0]
    assert abs(found[1] - expected) < 1e-12 and found[2] == found[1] and found[3] is found[4] is None


def test_end_to_end_job_beats_the_mean(spark, sf001, monkeypatch):
    monkeypatch.setattr(housing, "SWEEP_TRIALS", 2)
    monkeypatch.setattr(housing, "SWEEP_EPOCHS", 2)
    rows = housing.housing_value_end_to_end(spark, sf001).toPandas()
    assert rows["block_id"].is_unique and set(rows["split"].dropna()) == {"train", "test"}
    test, mean = rows[rows["split"] == "test"], rows[rows["split"] == "train"][housing.TARGET].mean()
    assert ((test["prediction"] - test[housing.TARGET]) ** 2).mean() < ((test[housing.TARGET] - mean) ** 2).mean()
