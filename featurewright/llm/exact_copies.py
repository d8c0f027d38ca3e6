"""Documents with equal texts, found by comparing short recipes instead of whole texts.

Each text is cut where its own content says so: after a byte at which a rolling hash of
the last 32 bytes ends in zeros.  Equal texts therefore have equal pieces.  A piece is
named by a short digest, and one pass over the distinct pieces makes sure that a name
stands for a single piece; pieces whose names clash are named by their whole content.
The list of names is the document's recipe.  Two texts are equal exactly if their
recipes are, so only recipes are grouped and joined, and no text moves again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.operators.order import materialize
from featurewright.session import ship_package

#: Bytes that the rolling hash looks back on; no piece is shorter, but for the last.
WINDOW = 32
#: A border follows one byte in 2,048 on average.
BORDER = np.uint32((1 << 11) - 1) << np.uint32(21)
LONGEST = 16_384
NAME_BYTES = 8
#: Bytes that are hashed at once.
STRETCH = 1 << 22
#: One random number for each byte value, the same in every task.
NUMBERS = np.random.default_rng(WINDOW).integers(0, 1 << 32, 256, dtype=np.uint32)
#: Groups of equal texts are joined in this many parts, so that a large one is shared out.
SALTS = 64
#: Equal rows that are written out from one array.
AT_ONCE = 4096


def _single_spaced(data: np.ndarray) -> np.ndarray:
    """The bytes with every run of white space as one space."""
    white = (data == 32) | ((data >= 9) & (data <= 13))
    kept = np.ones(len(data), bool)
    kept[1:] = ~(white[1:] & white[:-1])
    return np.where(white, np.uint8(32), data)[kept]


def _borders(data: np.ndarray) -> np.ndarray:
    """Places after bytes at which the hash of the window before them calls for a border."""
    found = []
    for start in range(0, len(data), STRETCH):
        lead = min(start, WINDOW - 1)
        rolled = NUMBERS[data[start - lead : start + STRETCH]]
        for step in (1, 2, 4, 8, 16):  # each step doubles the bytes that a hash covers
            rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
        places = np.flatnonzero((rolled & BORDER) == 0)
        found.append(places[places >= lead] + (start - lead + 1))
    return np.concatenate(found) if found else np.empty(0, np.int64)


def pieces(text: bytes) -> list[bytes]:
    """The pieces of a text with its white space made single; an empty text has none."""
    data = _single_spaced(np.frombuffer(text, np.uint8))
    whole, cuts, last = data.tobytes(), [0], len(data)
    for border in [*_borders(data).tolist(), last]:
        while border - cuts[-1] > LONGEST:
            cuts.append(cuts[-1] + LONGEST)
        if border - cuts[-1] >= WINDOW or border == last > cuts[-1]:
            cuts.append(border)
    return [whole[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts of a batch in UTF-8, one after the other; null counts as empty."""
    for text in batch["text"].cast(pa.large_binary()):
        yield text.as_py() or b""


def _name(piece: bytes, name_bytes: int) -> bytes:
    return blake2b(piece, digest_size=name_bytes).digest()


def _named_pieces(batches: Iterator[pa.RecordBatch], name_bytes: int) -> Iterator[pa.RecordBatch]:
    """The distinct pieces of some documents at a time, with their names."""

    def rows(found: set[bytes]) -> pa.RecordBatch:
        each = list(found)
        names = pa.array([_name(p, name_bytes) for p in each], pa.binary())
        return pa.RecordBatch.from_arrays([names, pa.array(each, pa.binary())], names=["name", "piece"])

    for batch in batches:
        found, held = set(), 0
        for text in _texts(batch):
            found.update(pieces(text))
            held += len(text)
            if held > STRETCH:
                yield rows(found)
                found, held = set(), 0
        yield rows(found)


def _recipes(batches: Iterator[pa.RecordBatch], name_bytes: int, clashing: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    """The recipe of each document, and the digest of its whole text."""
    for batch in batches:
        recipes, digests = [], []
        for text in _texts(batch):
            parts = pieces(text)
            names = [_name(p, name_bytes) for p in parts]
            recipes.append([n + p if n in clashing else n for n, p in zip(names, parts, strict=True)])
            digests.append(sha256(b"".join(parts)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(digests, pa.string()), pa.array(recipes, pa.list_(pa.binary()))],
            names=["id", "text_sha256", "recipe"],
        )


def _repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as ``times`` says, with its number ``copy`` from 0; no long array is made at once."""
    some = rows.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(AT_ONCE).cast("long"))))
    last = F.least(F.col("_from") + AT_ONCE, F.col(times)) - 1
    return some.withColumn("copy", F.explode(F.sequence("_from", last))).drop("_from")


def equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", name_bytes: int = NAME_BYTES) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it stays.

    Texts are equal if they are identical after every run of white space has become one
    space; null counts as empty.  Returns one row per document: its ``key``; ``keep_id``,
    the smallest key of its group; ``group_size``, the rows of the group; ``kept``, true
    for one row of each group; and ``text_sha256`` of the text so spaced.  A row without
    a key stays only if its whole group has none, and of rows with equal keys and texts
    one stays.  Other columns are ignored; an empty table gives an empty one.

    With names of 8 bytes, a corpus of 100 TB has some dozens of clashing names; they
    are the only ones that the driver holds.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    named = texts.select("text").mapInArrow(partial(_named_pieces, name_bytes=name_bytes), "name binary, piece binary")
    several = named.distinct().groupBy("name").count().where("count > 1")
    clashing = frozenset(bytes(r["name"]) for r in several.select("name").collect())

    id_type = texts.schema["id"].dataType.simpleString()
    recipes = texts.mapInArrow(
        partial(_recipes, name_bytes=name_bytes, clashing=clashing), f"id {id_type}, text_sha256 string, recipe array<binary>"
    )
    alike = materialize(spark, recipes.groupBy("id", "text_sha256", "recipe").agg(F.count("*").alias("copies")), "exact_copies")
    salted = alike.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    parts = salted.groupBy("recipe", "salt").agg(F.min("id").alias("first"), F.sum("copies").alias("rows"))
    groups = parts.groupBy("recipe").agg(F.min("first").alias("keep_id"), F.sum("rows").alias("group_size"))
    groups = parts.select("recipe", "salt").join(groups, "recipe")
    found = _repeated(salted.join(groups, ["recipe", "salt"]), "copies")
    return found.select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 0)).alias("kept"),
        "text_sha256",
    )
