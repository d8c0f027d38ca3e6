"""A small dense ReLU regressor trained data-parallel on Spark.

Each epoch the current weights travel to every task with the task closure
(a few hundred numbers); each partition runs mini-batch Adam steps over its
own rows with numpy and returns its updated weights and row count; the driver
averages the weights by row count.  Only one weight vector per partition
reaches the driver, never the data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from featurewright.session import ship_package
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType


@dataclass
class Network:
    sizes: list[int]
    params: list[np.ndarray]

    @staticmethod
    def init(sizes: Sequence[int], seed: int = 0) -> "Network":
        rng = np.random.default_rng(seed)
        params = []
        for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
            params.append(rng.normal(0, np.sqrt(2.0 / fan_in), (fan_in, fan_out)))
            params.append(np.zeros(fan_out))
        return Network(list(sizes), params)

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.params])

    def with_flat(self, v: np.ndarray) -> "Network":
        out, i = [], 0
        for p in self.params:
            out.append(v[i : i + p.size].reshape(p.shape))
            i += p.size
        return Network(self.sizes, out)

    def predict(self, x: np.ndarray) -> np.ndarray:
        h = x
        n_layers = len(self.params) // 2
        for k in range(n_layers):
            h = h @ self.params[2 * k] + self.params[2 * k + 1]
            if k < n_layers - 1:
                h = np.maximum(h, 0.0)
        return h[:, 0]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean squared error and its gradients for one mini-batch."""
        acts = [x]
        pre = []
        h = x
        n_layers = len(self.params) // 2
        for k in range(n_layers):
            z = h @ self.params[2 * k] + self.params[2 * k + 1]
            pre.append(z)
            h = np.maximum(z, 0.0) if k < n_layers - 1 else z
            acts.append(h)
        err = acts[-1][:, 0] - y
        loss = float(np.mean(err**2))
        delta = (2.0 / len(y)) * err[:, None]
        grads: list[np.ndarray] = [None] * len(self.params)
        for k in reversed(range(n_layers)):
            grads[2 * k] = acts[k].T @ delta
            grads[2 * k + 1] = delta.sum(axis=0)
            if k:
                delta = (delta @ self.params[2 * k].T) * (pre[k - 1] > 0)
        return loss, grads

    def to_json(self) -> str:
        return json.dumps({"sizes": self.sizes, "params": [p.tolist() for p in self.params]})

    @staticmethod
    def from_json(text: str) -> "Network":
        saved = json.loads(text)
        return Network(saved["sizes"], [np.array(p) for p in saved["params"]])


def batch_predictor(net: Network):
    """A function from an array column to predictions; each Python worker sets the network up once."""
    text = net.to_json()

    def load():
        return Network.from_json(text).predict

    return predict_batch_udf(load, return_type=DoubleType(), batch_size=4096, input_tensor_shapes=[[net.sizes[0]]])


def _optimizer_step(name, params, grads, state, lr, t):
    """One Adam or Adadelta update (in place)."""
    out = []
    for i, (p, g) in enumerate(zip(params, grads)):
        if name == "Adam":
            m, v = state.setdefault(i, (np.zeros_like(p), np.zeros_like(p)))
            m = 0.9 * m + 0.1 * g
            v = 0.999 * v + 0.001 * g * g
            state[i] = (m, v)
            mh, vh = m / (1 - 0.9**t), v / (1 - 0.999**t)
            out.append(p - lr * mh / (np.sqrt(vh) + 1e-7))
        else:
            eg, ex = state.setdefault(i, (np.zeros_like(p), np.zeros_like(p)))
            eg = 0.95 * eg + 0.05 * g * g
            dx = -np.sqrt(ex + 1e-7) / np.sqrt(eg + 1e-7) * g
            ex = 0.95 * ex + 0.05 * dx * dx
            state[i] = (eg, ex)
            out.append(p + lr * dx)
    return out


EPOCH_SCHEMA = StructType(
    [StructField("n", LongType()), StructField("weights", ArrayType(DoubleType())), StructField("loss_sum", DoubleType())]
)
EVAL_SCHEMA = StructType(
    [StructField("split", StringType()), StructField("n", LongType()), StructField("sse", DoubleType())]
)


def train_epoch(
    df: DataFrame, features: Sequence[str], label: str, net: Network, optimizer: str, lr: float,
    batch_size: int, seed: int,
) -> Network:
    """One data-parallel epoch: local mini-batch steps per partition, weights averaged by rows."""
    start = net.flat()
    sizes = net.sizes
    feats = list(features)

    def run(batches):
        local = Network.init(sizes).with_flat(start.copy())
        state: dict = {}
        rng = np.random.default_rng(seed)
        n, loss_sum, t = 0, 0.0, 0
        for pdf in batches:
            if not len(pdf):
                continue
            x = pdf[feats].to_numpy(dtype="float64")
            y = pdf[label].to_numpy(dtype="float64")
            order = rng.permutation(len(y))
            for s in range(0, len(y), batch_size):
                idx = order[s : s + batch_size]
                loss, grads = local.gradients(x[idx], y[idx])
                t += 1
                local = Network(sizes, _optimizer_step(optimizer, local.params, grads, state, lr, t))
                loss_sum += loss * len(idx)
            n += len(y)
        if n:
            yield pd.DataFrame({"n": [n], "weights": [local.flat().tolist()], "loss_sum": [loss_sum]})

    ship_package(df.sparkSession)
    parts = df.select(*feats, label).mapInPandas(run, EPOCH_SCHEMA).collect()
    total = sum(r["n"] for r in parts)
    if not total:
        return net
    avg = sum(np.asarray(r["weights"]) * r["n"] for r in parts) / total
    return net.with_flat(avg)


def evaluate(df: DataFrame, features: Sequence[str], label: str, split: str, net: Network) -> dict[str, tuple[int, float]]:
    """``{split: (rows, mse)}`` of the network's predictions."""
    flat, sizes, feats = net.flat(), net.sizes, list(features)

    def run(batches):
        local = Network.init(sizes).with_flat(flat)
        acc: dict[str, list] = {}
        for pdf in batches:
            if not len(pdf):
                continue
            err = local.predict(pdf[feats].to_numpy(dtype="float64")) - pdf[label].to_numpy(dtype="float64")
            for s, e in pd.DataFrame({"s": pdf[split].to_numpy(), "e2": err**2}).groupby("s")["e2"]:
                a = acc.setdefault(s, [0, 0.0])
                a[0] += len(e)
                a[1] += float(e.sum())
        if acc:
            yield pd.DataFrame({"split": list(acc), "n": [v[0] for v in acc.values()], "sse": [v[1] for v in acc.values()]})

    ship_package(df.sparkSession)
    rows = df.select(*feats, label, split).mapInPandas(run, EVAL_SCHEMA).groupBy("split").sum("n", "sse").collect()
    return {r["split"]: (r["sum(n)"], r["sum(sse)"] / r["sum(n)"]) for r in rows if r["sum(n)"]}
