"""Near-duplicate documents by BagMinHash, banding and exact verification.

A document is a multiset of five-word shingles.  Its signature holds, for each of
M slots, the earliest point that falls there among Poisson processes over the
levels of each shingle's count; two documents share a slot with a probability of
exactly their weighted Jaccard similarity.  The levels form layers of doubling
width with a process each, so a high count costs only its logarithm.

Exact copies are folded into one representative first.  Representatives that
share a band of the signature meet in a bucket.  Each is compared with the
bucket's first; what still lies in different classes after that is compared
across classes, in blocks of documents.  Every link is verified on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.llm.components import connected_components
from featurewright.llm.groups import whole_groups
from featurewright.llm.shingles import mix, shingle_counts, slices
from featurewright.operators.order import materialize
from featurewright.session import ship_package

SIMILARITY = 0.8
BANDS, ROWS = 26, 5
SLOTS = BANDS * ROWS
#: Documents whose signatures agree in a smaller share of slots are not verified: five
#: standard deviations of the estimate below the similarity that counts.
ESTIMATE = 0.8 - 5 * (0.8 * 0.2 / SLOTS) ** 0.5
#: Documents, and bytes of their texts, in a block of a large bucket.
BLOCK_ROWS, BLOCK_BYTES = 2048, 1 << 23
GROUP = ["bucket", "low", "high"]


def bag_minhash(text_of: np.ndarray, shingle: np.ndarray, count: np.ndarray, n: int, slots: int = SLOTS) -> np.ndarray:
    """One row of ``slots`` arrival times for each of ``n`` multisets; infinite for an empty one."""
    layers = []
    low, width = 0, 1
    while (held := count > low).any():
        seed = mix(shingle[held] + np.uint64((low + 1) * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF))
        size = int(held.sum())
        layers.append((text_of[held], seed, count[held] - low, np.full(size, width)))
        low, width = low + width, max(1, low + width)
    if not layers:
        return np.full((n, slots), np.inf)
    of, seed, level, width = (np.concatenate(x) for x in zip(*layers, strict=True))
    arrival, first = np.zeros(len(of)), np.full(n * slots, np.inf)
    latest = np.full(n, np.inf)
    step = np.uint64(0x9E3779B97F4A7C15)
    while len(of):
        seed = seed + step
        draw, place = mix(seed), mix(seed ^ np.uint64(0x5851F42D4C957F2D))
        arrival = arrival - np.log(((draw >> np.uint64(12)) + np.uint64(1)) * 2.0**-52) / width
        soon = arrival < latest[of]
        of, seed, level, width, arrival, place = (x[soon] for x in (of, seed, level, width, arrival, place))
        counts = (place >> np.uint64(32)).astype(np.float64) * 2.0**-32 * width < level
        slot = (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % slots
        np.minimum.at(first, of[counts] * slots + slot[counts], arrival[counts])
        latest = first.reshape(n, slots).max(axis=1)
    return first.reshape(n, slots)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bands and a byte per slot for each text; nulls for texts without words."""
    for batch in batches:
        for start, end in slices(batch["text"]):
            part = batch.slice(start, end - start)
            times = bag_minhash(*shingle_counts(part["text"]), len(part))
            empty = pa.array(np.isinf(times[:, 0]))
            bits = mix(times.view(np.uint64))
            bands = np.zeros((len(part), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                bands = mix(bands + bits[:, row::ROWS])
            listed = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS)
            sketch = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(SLOTS), len(part), [None, pa.py_buffer((bits & np.uint64(255)).astype(np.uint8).tobytes())]
            )
            clear = lambda values, kind: pc.if_else(empty, pa.scalar(None, kind), values.cast(kind))
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in ("id", "copy", "mark", "bytes")), clear(listed, pa.list_(pa.int64())), clear(sketch, pa.binary())],
                names=["id", "copy", "mark", "bytes", "bands", "sketch"],
            )


def overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of paired texts; 0 without words."""
    (of_a, a, n_a), (of_b, b, n_b) = shingle_counts(left), shingle_counts(right)
    shift = np.uint64(44)
    key_a, key_b = (of_a.astype(np.uint64) << shift) | a, (of_b.astype(np.uint64) << shift) | b
    both, at_a, at_b = np.intersect1d(key_a, key_b, assume_unique=True, return_indices=True)
    pairs = len(left)
    shared = np.bincount((both >> shift).astype(np.int64), np.minimum(n_a[at_a], n_b[at_b]), pairs)
    union = np.bincount(of_a, n_a, pairs) + np.bincount(of_b, n_b, pairs) - shared
    return shared / np.maximum(union, 1)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch["text_a"]):
            part = batch.slice(start, end - start)
            linked = pa.array(overlap(part["text_a"], part["text_b"]) >= SIMILARITY)
            yield pa.RecordBatch.from_arrays([part["a"], part["b"]], names=["a", "b"]).filter(linked)


def _rivals(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of one bucket with those of other classes whose signatures are similar.

    Rows come from two blocks or one.  A pair that shares several bands is left to one of their buckets.
    """
    sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(rows), SLOTS)
    bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(len(rows), BANDS)
    marks, classes, blocks = (rows[c].to_numpy() for c in ("mark", "class", "block"))
    bucket = rows["bucket"][0].as_py()
    one_block = rows["low"][0].as_py() == rows["high"][0].as_py()
    names, sizes = np.unique(classes, return_counts=True)
    common = names[sizes.argmax()]
    for i in np.flatnonzero(classes != common):  # all of the others share the commonest class
        other = (classes != classes[i]) & ((classes == common) | (np.arange(len(rows)) > i))
        other = np.flatnonzero(other if one_block else other & (blocks != blocks[i]))
        near = other[(sketch[other] == sketch[i]).mean(axis=1) >= ESTIMATE]
        turn = (np.arange(BANDS) + (marks[near] ^ marks[i])[:, None]) % BANDS
        met = np.where(bands[near] == bands[i], turn, BANDS).argmin(axis=1)
        yield i, near[bands[i][met] == bucket]


def _with_rivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that have a similar signature in another class of their bucket."""
    for groups in whole_groups(batches, GROUP):
        for rows in groups:
            chosen = np.zeros(len(rows), bool)
            for i, near in _rivals(rows):
                chosen[near] = True
                chosen[i] |= len(near) > 0
            if chosen.any():
                yield from rows.filter(pa.array(chosen)).combine_chunks().to_batches()


class _Multisets:
    """The shingles of a block of texts, to compare one text with many."""

    def __init__(self, texts: pa.Array) -> None:
        parts = [(start, *shingle_counts(texts.slice(start, end - start))) for start, end in slices(texts)]
        of = np.concatenate([start + of for start, of, _, _ in parts])
        names, self.codes = np.unique(np.concatenate([x for _, _, x, _ in parts]), return_inverse=True)
        self.counts = np.concatenate([n for *_, n in parts])
        self.edges = np.searchsorted(of, np.arange(len(texts) + 1))
        self.sizes = np.bincount(of, self.counts, len(texts))
        self.held = np.zeros(len(names), self.counts.dtype)

    def similarity(self, i: int, others: np.ndarray) -> np.ndarray:
        """Weighted Jaccard similarity of text ``i`` with each of ``others``."""
        own = slice(self.edges[i], self.edges[i + 1])
        self.held[self.codes[own]] = self.counts[own]
        lengths = self.edges[others + 1] - self.edges[others]
        at = np.arange(lengths.sum()) + np.repeat(self.edges[others] - (np.cumsum(lengths) - lengths), lengths)
        common = np.minimum(self.held[self.codes[at]], self.counts[at])
        shared = np.bincount(np.repeat(np.arange(len(others)), lengths), common, len(others))
        self.held[self.codes[own]] = 0
        return shared / np.maximum(self.sizes[i] + self.sizes[others] - shared, 1)


def _bucket_links(rows: pa.Table) -> list[tuple[int, int]]:
    """Links that join the classes of one bucket, one for each two classes that meet."""
    ids, classes = rows["id"].to_numpy(), rows["class"].to_numpy().copy()
    texts = _Multisets(pa.concat_arrays(rows["text"].chunks))
    found = []
    for i, near in _rivals(rows):
        near = near[classes[near] != classes[i]]
        similar = near[texts.similarity(i, near) >= SIMILARITY]
        for name, at in zip(*np.unique(classes[similar], return_index=True), strict=True):
            found.append((ids[i], ids[similar[at]]))
            classes[classes == name] = classes[i]
    return found


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for groups in whole_groups(batches, GROUP):
        found = [pair for rows in groups for pair in _bucket_links(rows)]
        a, b = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _links_across_classes(members: DataFrame, classes: DataFrame, signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between documents that share a bucket but not yet a class.

    A large bucket is cut into blocks that meet in pairs.  Signatures meet first; the
    texts of those that are similar then meet in the same way, so a text is sent once
    for each block it meets, not once for each pair.
    """
    spark = members.sparkSession
    placed = members.join(classes, F.col("id") == F.col("node"), "left").select(
        "bucket", "id", "mark", "bytes", F.coalesce("component", "id").alias("class")
    )
    mixed = (
        placed.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.min("class").alias("least"), F.max("class").alias("most"))
        .where("least < most")
        .select("bucket", F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    )
    rows = (
        placed.drop("bytes")
        .join(mixed, "bucket")
        .join(signatures, ["id", "mark"])
        .withColumn("block", F.pmod(F.xxhash64("id", "mark"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select(*GROUP, "id", "mark", "class", "block", "sketch", "bands")
    )
    meet = lambda rows: rows.repartition(*GROUP).sortWithinPartitions(*GROUP)
    rivals = materialize(spark, meet(rows).mapInArrow(_with_rivals, rows.schema), "near_duplicates")
    links = meet(rivals.join(texts, ["id", "mark"])).mapInArrow(_link, "a long, b long")
    return materialize(spark, links, "near_duplicates")


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The class of near duplicates that each document belongs to.

    Two documents are linked if the weighted Jaccard similarity of their five-word
    shingles is 0.8 or more, or if their texts are equal; classes are the connected
    components of these links.  Returns ``key`` (a long) and ``class_id``, the smallest
    key of the class, for every row.  Documents without words, null texts included,
    are linked with nothing; rows that share a key share a class; rows without a key
    get a null class.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("mark"))
    signed = texts.select(
        "id", "text", F.unhex(F.md5("text")).alias("copy"), "mark", F.octet_length("text").alias("bytes")
    ).mapInArrow(_sign, "id long, copy binary, mark long, bytes int, bands array<long>, sketch binary")
    signed = materialize(spark, signed, "near_duplicates")

    copies = signed.where("bands is not null and id is not null").select("id", "copy")
    first = copies.groupBy("copy").agg(F.min("id").alias("first"))
    # A document with many copies is one representative; `folded` links the copies to it.
    folded = copies.join(first, "copy").select("id", "first").distinct()
    leaders = signed.join(first.withColumnRenamed("first", "id"), ["id", "copy"]).dropDuplicates(["id", "copy"])
    members = leaders.select("id", "mark", "bytes", F.explode("bands").alias("bucket"))
    pivots = members.groupBy("bucket").agg(
        F.min("id").alias("a"), F.min_by("mark", "id").alias("mark_a"), F.max("id").alias("z")
    )
    members = materialize(spark, members.join(pivots.where("a < z").drop("z"), "bucket"), "near_duplicates")

    involved = members.select("id", "mark").distinct()
    texts = texts.join(involved, ["id", "mark"], "left_semi").dropDuplicates(["id", "mark"])
    texts = materialize(spark, texts, "near_duplicates")
    side = lambda name: texts.select(*(F.col(c).alias(f"{c}_{name}") for c in texts.columns))
    pairs = members.where("a < id").select(
        F.col("a").alias("id_a"), "mark_a", F.col("id").alias("id_b"), F.col("mark").alias("mark_b")
    )
    paired = pairs.distinct().join(side("b"), ["id_b", "mark_b"]).join(side("a"), ["id_a", "mark_a"])
    links = paired.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "text_a", "text_b")
    links = materialize(spark, links.mapInArrow(_verify, "a long, b long"), "near_duplicates")
    # Different texts under one key belong together.
    several = folded.groupBy("id").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most")
    links = links.union(folded.join(several, "id").select("id", "first"))

    classes = connected_components(links)
    more = _links_across_classes(members, classes, leaders.select("id", "mark", "sketch", "bands"), texts)
    if not more.isEmpty():
        classes = connected_components(classes.union(more))

    resolved = folded.join(classes, F.col("first") == F.col("node"), "left").select(
        "id", F.coalesce("component", "first").alias("class_id")
    )
    resolved = resolved.groupBy("id").agg(F.min("class_id").alias("class_id"))
    return (
        docs.select(docs[key].cast("long").alias("id"))
        .join(resolved, "id", "left")
        .select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"))
    )
