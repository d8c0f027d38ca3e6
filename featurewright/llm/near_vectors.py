"""Near-duplicate vectors by counting collisions on sorted projections.

Two unit vectors with a cosine of 0.98 differ by 0.2 at most, and so little on a
random direction that they nearly always fall into a narrow window around each
other there.  Vectors are sorted along many directions; each vector's window is
counted on every one, and pairs with enough collisions are verified by their exact
cosine.  The window and the count are set from the chance that a pair at the limit
would be missed.

Only vectors that some other projections already place together are counted.  A
table cuts several directions at once into cells, and vectors of a label that share a
cell meet; further tables with other directions catch pairs that a border separates.
How many directions make a cell is chosen from the data, so that moving and comparing
rows takes the least work: more vectors get smaller cells and a few more tables, not
larger meetings.  Crowded cells are cut into blocks, each two of which meet in one
group of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, comb, erf, log, pi, sqrt

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.llm.components import connected_components
from featurewright.llm.groups import whole_groups
from featurewright.llm.shingles import mix
from featurewright.operators.order import materialize
from featurewright.session import ship_package

COSINE = 0.98
DIRECTIONS = 32
#: Half width of a window, in standard deviations of what separates a pair at the limit.
WINDOW = 2.0
MISSED = 1e-6
#: Width of a cell along each of its directions, in the same unit.
CELL = 10.0
#: Chance that a pair at the limit meets in no table.
UNMET = 1e-3
#: Numbers of directions that may make a cell.
DEPTHS = range(0, 34, 3)
#: Comparisons that take as long as moving one row to one more table.
MOVE = 1000
BLOCK_ROWS = 1024
PAIRS_AT_ONCE = 1 << 16

PLACED = "row long, space long, size int, vector array<double>, copies long"


def least_collisions(directions: int = DIRECTIONS, window: float = WINDOW, missed: float = MISSED) -> int:
    """The largest count that a pair at the limit reaches but for a chance of ``missed``."""
    p, below, n = erf(window / sqrt(2)), 0.0, 0
    while (below := below + comb(directions, n) * p**n * (1 - p) ** (directions - n)) <= missed:
        n += 1
    return n


def _directions(dimensions: int) -> np.ndarray:
    """The same random unit directions, one a column, in every task."""
    drawn = np.random.default_rng(dimensions).standard_normal((dimensions, DIRECTIONS))
    return drawn / np.linalg.norm(drawn, axis=0)


def _spread(dimensions: int) -> float:
    """Standard deviation, on a random direction, of the difference of a pair at the limit."""
    return sqrt(2 * (1 - COSINE) / dimensions)


def _units(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def tables_needed(depth: int) -> int:
    """Tables after which a pair at the limit has met but for a chance of ``UNMET``."""
    together = (1 - sqrt(2 / pi) / CELL) ** depth
    return 1 if depth == 0 else ceil(log(UNMET) / log(1 - together))


def cells(units: np.ndarray, table: int, depths: Sequence[int]) -> np.ndarray:
    """The cell of each vector in a table, a column for each number of directions."""
    n = units.shape[1]
    draw = np.random.default_rng([n, table])
    directions = draw.standard_normal((n, max(depths)))
    width = CELL * _spread(n) * np.linalg.norm(directions, axis=0)
    steps = np.floor(units @ directions / width + draw.random(max(depths))).astype(np.int64).view(np.uint64)
    held = np.zeros((len(units), max(depths) + 1), np.uint64)
    for i in range(max(depths)):
        held[:, i + 1] = mix(held[:, i] + steps[:, i] + np.uint64(1))
    return (held[:, list(depths)] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _placer(tables: int, depths: Sequence[int]):
    """Adds ``cells``: each vector's cell for every table and number of directions."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            found = np.zeros((len(batch), tables * len(depths)), np.int32)
            for d in np.unique(sizes):
                units = _units(batch["vector"].filter(pa.array(sizes == d)), int(d))
                found[sizes == d] = np.hstack([cells(units, t, depths) for t in range(tables)])
            edges = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1])
            listed = pa.ListArray.from_arrays(edges, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, listed], names=[*batch.schema.names, "cells"])

    return place


def _best_depth(leaders: DataFrame) -> int:
    """The number of directions a cell that takes the least work, by the crowding of one table's cells."""
    tried = leaders.mapInArrow(_placer(1, DEPTHS), f"{PLACED}, cells array<int>")
    crowds = tried.select("space", F.posexplode("cells").alias("at", "cell")).groupBy("space", "at", "cell").count()
    met = {r["at"]: r["met"] for r in crowds.groupBy("at").agg((F.sum(F.col("count") ** 2) / F.sum("count")).alias("met")).collect()}
    return min(DEPTHS, key=lambda d: tables_needed(d) * (met.get(DEPTHS.index(d), 0) + MOVE))


def _colliding(queries: np.ndarray, others: np.ndarray, width: float) -> np.ndarray:
    """Whether each query has enough collisions with each of the others."""
    counts = np.zeros((len(queries), len(others)), np.int8)
    at = np.arange(len(queries))
    for q, o in zip(queries.T, others.T, strict=True):
        order = np.argsort(o)
        inside = np.zeros((len(queries), len(others) + 1), np.int8)
        inside[at, np.searchsorted(o[order], q - width, side="left")] += 1
        inside[at, np.searchsorted(o[order], q + width, side="right")] -= 1
        counts[:, order] += np.cumsum(inside[:, :-1], axis=1, dtype=np.int8)
    return counts >= least_collisions()


def _linked(units: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs between two sets of rows with a high enough cosine."""
    along = units @ _directions(units.shape[1])
    width = WINDOW * _spread(units.shape[1])
    found = [(np.empty(0, np.int64),) * 2]
    for start in range(0, len(first), 512):
        rows = first[start : start + 512]
        i, j = np.nonzero(_colliding(along[rows], along[second], width))
        i, j = rows[i], second[j]
        for k in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[k : k + PAIRS_AT_ONCE], j[k : k + PAIRS_AT_ONCE]
            near = np.einsum("ij,ij->i", units[a], units[b]) >= COSINE
            found.append((a[near], b[near]))
    i, j = (np.concatenate(x) for x in zip(*found, strict=True))
    return i, j


def _leaders(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first row that each row reaches over the pairs ``i``, ``j``."""
    leader = np.arange(n)
    while True:
        before = leader.copy()
        np.minimum.at(leader, i, before[j])
        np.minimum.at(leader, j, before[i])
        leader = leader[leader]
        if (leader == before).all():
            return leader


def _newly_met(cells: np.ndarray, table: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether the pairs ``i``, ``j`` share no cell of an earlier table, where they would have been counted."""
    new = np.ones(len(i), bool)
    for earlier in range(table):
        new &= cells[i, earlier] != cells[j, earlier]
    return new


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector of a meeting of two blocks: its links found there and the first vector that it reaches."""
    for groups in whole_groups(batches, ["meeting"]):
        for rows in groups:
            rows = rows.sort_by("row").combine_chunks()
            units = _units(rows["vector"], len(rows["vector"][0]))
            side, copies, ids = (rows[c].to_numpy() for c in ("side", "copies", "row"))
            first = np.flatnonzero(side == 0)
            if (side == 0).all():  # one block with itself: each pair once
                i, j = _linked(units, first, first)
                i, j = i[i < j], j[i < j]
            else:
                i, j = _linked(units, first, np.flatnonzero(side == 1))
            placed = rows["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            new = _newly_met(placed, rows["table"][0].as_py(), i, j)
            i, j = i[new], j[new]
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            some = links > 0
            reached = ids[_leaders(len(ids), i, j)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(reached[some])],
                names=["row", "links", "reached"],
            )


def _meetings(placed: DataFrame) -> DataFrame:
    """The meetings of each row: its block of a cell with every block of that cell, its own included."""
    held = placed.select("row", "space", F.posexplode("cells").alias("table", "cell"))
    crowds = held.groupBy("space", "table", "cell").count().where("count > 1")
    crowds = crowds.select("space", "table", "cell", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).alias("block")
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = held.join(crowds, ["space", "table", "cell"]).select("row", "space", "table", "cell", block, each)
    meeting = F.xxhash64("space", "table", "cell", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.select("row", "table", meeting.alias("meeting"), (F.col("block") > F.col("other")).cast("int").alias("side"))


def near_vector_links(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", label: str = "label") -> DataFrame:
    """Links between vectors of one label with a cosine of 0.98 or more.

    Returns for every row ``key``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (smallest key that links reach, its own included).  A pair at the
    limit is missed with a chance of 0.001, closer ones more rarely; no pair below it is
    linked.  Rows with a null key or label, and vectors that are null, empty, zero or
    hold null or non-finite components, link with nothing; nor do vectors of different
    lengths.  Equal vectors link with each other, also under one key: each row is a
    vector of its own.  Keys are long values; other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(vectors[key].alias("id"), vectors[label].alias("label"), vectors[vector].alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    complete = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(complete, F.lit(False))
    space = F.xxhash64("label", F.size("vector")).alias("space")
    same = F.struct("label", F.xxhash64("vector"), F.xxhash64(F.reverse("vector")), F.size("vector")).alias("same")
    numbered = rows.where(usable).select(
        F.monotonically_increasing_id().alias("row"), "id", space, same, F.size("vector").alias("size"), "vector"
    )
    numbered = materialize(spark, numbered, "near_vectors")

    equal = numbered.groupBy("same").agg(F.min("row").alias("first"), F.min("id").alias("least"), F.count("*").alias("copies"))
    folded = materialize(spark, numbered.select("row", "id", "same").join(equal, "same").drop("same"), "near_vectors")
    leaders = numbered.join(folded.where("row = first").select("row", "copies"), "row")
    leaders = leaders.select("row", "space", "size", F.col("vector").cast("array<double>").alias("vector"), "copies")
    depth = _best_depth(leaders)
    placed = leaders.mapInArrow(_placer(tables_needed(depth), [depth]), f"{PLACED}, cells array<int>")
    placed = materialize(spark, placed, "near_vectors")

    met = (
        placed.join(_meetings(placed), "row")
        .select("meeting", "table", "side", "row", "copies", "cells", "vector")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(_meet, "row long, links long, reached long")
    )
    met = materialize(spark, met, "near_vectors")
    links = met.groupBy("row").agg(F.sum("links").alias("links")).withColumnRenamed("row", "first")
    components = connected_components(met.select("row", "reached")).withColumnRenamed("node", "first")
    least = folded.where("row = first").join(components, "first").groupBy("component").agg(F.min("least").alias("component_id"))
    components = components.join(least, "component").select("first", "component_id")
    found = folded.join(links, "first", "left").join(components, "first", "left").select(
        F.col("id").alias(key),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("component_id", "least").alias("component_id"),
    )
    return found.union(rows.where(~usable).select("id", F.lit(0).cast("long"), "id"))
