"""Boosted regression trees over number columns, for tables of any size.

Rows are binned once and kept as numpy blocks, with what the trees so far leave of each
label.  Every level of a tree then takes one Spark job: tasks sum that rest by node and
bin, and the best cut of each column is found where its sums meet.  Only cuts reach the
Spark driver.  A table that fits one task is trained there, in the same way.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd

from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.models.boosting import CHECKPOINT_ROUNDS, LEAST_GAIN
from featurewright.session import shared_dir, ship_package

#: Rows that one task trains on alone.
TASK_ROWS = 3 << 19
#: Rows of a block.
BLOCK_ROWS = 1 << 16


class LevelTree(NamedTuple):
    """A complete tree, level by level: values of ``place`` above ``cut`` go right; ``value`` has the leaves.

    A node that is not worth a split sends every row left.  While a tree is trained, ``cut`` is a bin.
    """

    place: np.ndarray
    cut: np.ndarray
    value: np.ndarray


class Block(NamedTuple):
    """Binned rows, column by column, and what the trees so far leave of their labels."""

    bins: np.ndarray
    rest: np.ndarray


class Cuts(NamedTuple):
    """The best cut of a column in each node of a level, with sums and counts of the rows on both sides."""

    gain: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray


def slots(table: np.ndarray, tree: LevelTree, levels: int) -> np.ndarray:
    """Where each row stands after some levels; ``table`` has a line for each column."""
    rows = table.shape[1]
    flat, at, start = table.ravel(), np.arange(rows), tree.place * rows
    slot = np.zeros(rows, np.intp)
    for level in range(levels):
        node = slot + ((1 << level) - 1)
        slot += slot
        slot += flat.take(start.take(node) + at) > tree.cut.take(node)
    return slot


def level_sums(blocks: Iterable[Block], tree: LevelTree, level: int, bins: int) -> np.ndarray:
    """Sums of the rest, and counts, by column, node and bin."""
    total, size = np.zeros(1), bins << level
    for block in blocks:
        first = slots(block.bins, tree, level) * bins
        keys = (first + column for column in block.bins)
        total = total + np.stack([(np.bincount(k, block.rest, size), np.bincount(k, minlength=size)) for k in keys])
    return total.reshape(-1, 2, 1 << level, bins) if total.ndim > 1 else np.empty((0, 2, 1 << level, bins))


def best_cuts(sums: np.ndarray) -> Cuts:
    """The cuts of one column that lower the squared error most."""
    running = np.cumsum(sums, axis=2)
    total, left = running[:, :, -1:], running[:, :, :-1]
    right = total - left

    def explained(side: np.ndarray) -> np.ndarray:
        return side[0] ** 2 / np.maximum(side[1], 1)

    gain = np.where((left[1] > 0) & (right[1] > 0), explained(left) + explained(right) - explained(total), 0)
    best = gain.argmax(axis=1)
    nodes = np.arange(len(best))
    return Cuts(gain[nodes, best], best, left[:, nodes, best], right[:, nodes, best])


def grow(cuts_of: Callable[[LevelTree, int], Sequence[Cuts]], depth: int, bins: int, step: float) -> LevelTree:
    """A tree from the best cuts of all columns, asked for level by level."""
    nodes = (1 << depth) - 1
    tree = LevelTree(np.zeros(nodes, np.int64), np.full(nodes, bins), np.zeros(nodes + 1))
    for level in range(depth):
        gain, cut, left, right = (np.stack(x) for x in zip(*cuts_of(tree, level), strict=True))
        place, node = gain.argmax(axis=0), np.arange(1 << level)
        split = gain[place, node] > LEAST_GAIN
        at = node + (1 << level) - 1
        tree.place[at] = np.where(split, place, 0)
        tree.cut[at] = np.where(split, cut[place, node], bins)
    sides = np.stack([left[place, :, node], right[place, :, node]], axis=1)
    sides[~split] = sides[~split].sum(axis=1, keepdims=True)
    tree.value[:] = (step * sides[..., 0] / np.maximum(sides[..., 1], 1)).ravel()
    return tree


def _advanced(block: Block, tree: LevelTree) -> Block:
    return block._replace(rest=block.rest - tree.value.take(slots(block.bins, tree, len(tree.value).bit_length() - 1)))


def _trained(blocks: Iterable[Block], steps: Sequence[float], depth: int, bins: int) -> Iterator[LevelTree]:
    """All trees, from rows that are all at hand."""
    held = list(blocks)
    for step in steps:
        tree = grow(lambda t, level: [best_cuts(s) for s in level_sums(held, t, level, bins)], depth, bins, step)
        held = [_advanced(b, tree) for b in held]
        yield tree


def _sums_by_column(number: int, blocks: Iterator[Block], tree: LevelTree, level: int, bins: int) -> Iterator:
    return ((place, (number, sums)) for place, sums in enumerate(level_sums(blocks, tree, level, bins)))


def _met(item: tuple) -> tuple[int, Cuts]:
    place, parts = item
    return place, best_cuts(sum(sums for _, sums in sorted(parts, key=lambda p: p[0])))


def _trained_together(blocks: RDD, steps: Sequence[float], depth: int, bins: int, columns: int) -> Iterator[LevelTree]:
    """All trees, from rows that stay where they are."""
    state = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    cached = [state]

    def cuts_of(tree: LevelTree, level: int) -> list[Cuts]:
        summed = state.mapPartitionsWithIndex(partial(_sums_by_column, tree=tree, level=level, bins=bins))
        return [cuts for _, cuts in sorted(summed.groupByKey(columns).map(_met).collect(), key=lambda c: c[0])]

    for number, step in enumerate(steps, start=1):
        tree = grow(cuts_of, depth, bins, step)
        yield tree
        state = state.map(partial(_advanced, tree=tree)).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(state)
        if number % CHECKPOINT_ROUNDS == 0 and number < len(steps):
            state.checkpoint()
            state.count()
        while len(cached) > 2:  # the newest is computed from the one before it
            cached.pop(0).unpersist()
    for old in cached:
        old.unpersist()


def _binned(frames: Iterator[pd.DataFrame], cuts: Sequence[np.ndarray]) -> Iterator[pd.DataFrame]:
    """Blocks of rows as bytes; the last column is the label."""

    def block(held: list[pd.DataFrame]) -> pd.DataFrame:
        *columns, label = pd.concat(held).to_numpy(np.float64).T
        bins = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, columns, strict=True)]).astype(np.int16)
        return pd.DataFrame({"bins": [bins.tobytes()], "rest": [label.tobytes()]})

    held, rows = [], 0
    for frame in frames:
        held, rows = [*held, frame], rows + len(frame)
        if rows >= BLOCK_ROWS:
            yield block(held)
            held, rows = [], 0
    if rows:
        yield block(held)


def _numbered(partition: int, blocks: Iterator) -> Iterator[tuple[int, Block]]:
    """Blocks with numbers that deal them evenly."""
    for number, (bins, rest) in enumerate(blocks, start=partition):
        rest = np.frombuffer(rest)
        yield number, Block(np.frombuffer(bins, np.int16).reshape(-1, len(rest)), rest)


def fit_cuts(numbers: DataFrame, columns: Sequence[str], bins: int) -> list[np.ndarray]:
    """Cuts between all values of a column that has few, else between ranges of about as many rows each."""
    sizes = numbers.agg(*[F.approx_count_distinct(c) for c in columns]).first()
    shares = [i / bins for i in range(1, bins)]
    found = numbers.agg(*[
        F.collect_set(c) if size <= bins else F.percentile_approx(c, shares, 10 * bins) for c, size in zip(columns, sizes, strict=True)
    ]).first()
    values = [np.unique(v) for v in found]
    return [(v[1:] + v[:-1]) / 2 if size <= bins else v for v, size in zip(values, sizes, strict=True)]


def boost_regression(
    rows: DataFrame, columns: Sequence[str], label: str, rounds: int, depth: int, step: float, bins: int, task_rows: int = TASK_ROWS
) -> list[LevelTree]:
    """Trees whose values sum to a prediction of ``label`` with little squared error.

    The first tree counts in full, each later one by ``step``.  A column is cut into about
    ``bins`` ranges.  Columns hold no missing values.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shared_dir(spark)
    numbers = rows.select(*[F.col(c).cast("double").alias(c) for c in (*columns, label)])
    cuts = fit_cuts(numbers, columns, bins)
    n, bins = numbers.count(), max(1, *map(len, cuts)) + 1
    packed = numbers.mapInPandas(partial(_binned, cuts=cuts), "bins binary, rest binary").rdd
    tasks = 1 if n <= task_rows else spark.sparkContext.defaultParallelism
    blocks = packed.mapPartitionsWithIndex(_numbered).partitionBy(tasks, int).values()
    steps = [1.0] + [step] * (rounds - 1)
    if tasks == 1:
        trees = blocks.mapPartitions(partial(_trained, steps=steps, depth=depth, bins=bins)).collect()
    else:
        trees = list(_trained_together(blocks, steps, depth, bins, len(columns)))
    return [_with_values(t, cuts) for t in trees]


def _with_values(tree: LevelTree, cuts: Sequence[np.ndarray]) -> LevelTree:
    """A trained tree with values for bins."""
    values = [cuts[p][c] if c < len(cuts[p]) else np.inf for p, c in zip(tree.place, tree.cut, strict=True)]
    return tree._replace(cut=np.array(values))


def predict(trees: Sequence[LevelTree], table: np.ndarray) -> np.ndarray:
    """The sum of the trees' values for each row; ``table`` has a line for each column."""
    total = np.zeros(table.shape[1])
    for tree in trees:
        total += tree.value.take(slots(table, tree, len(tree.value).bit_length() - 1))
    return total


class RegressionTrees(Estimator):
    """``boost_regression`` as a pipeline stage; it takes the arguments after ``rows``."""

    def __init__(self, columns: Sequence[str], label: str, **params):
        super().__init__()
        self.columns, self.label, self.params_used = list(columns), label, params

    def _fit(self, dataset: DataFrame) -> RegressionTreesModel:
        return RegressionTreesModel(self.columns, boost_regression(dataset, self.columns, self.label, **self.params_used))


class RegressionTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Trained trees that add ``prediction``, saved and loaded with their pipeline."""

    inputCols = Param(Params._dummy(), "inputCols", "number columns in the order of their places", TypeConverters.toListString)
    trees = Param(Params._dummy(), "trees", "the trees as JSON", TypeConverters.toString)

    def __init__(self, input_cols: Sequence[str] = (), trees: Sequence[LevelTree] = ()):
        super().__init__()
        self._set(inputCols=list(input_cols), trees=json.dumps([[column.tolist() for column in t] for t in trees]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        trees = [LevelTree(*map(np.array, t)) for t in json.loads(self.getOrDefault(self.trees))]

        def score(*columns: pd.Series) -> pd.Series:
            return pd.Series(predict(trees, np.stack([c.to_numpy(np.float64) for c in columns])))

        values = [F.col(c).cast("double") for c in self.getOrDefault(self.inputCols)]
        return dataset.withColumn("prediction", F.pandas_udf(score, "double")(*values))
