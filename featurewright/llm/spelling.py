"""Spelling variants: words one edit apart, the rare one led back to the frequent one.

Two words differ by one inserted, deleted or replaced code point exactly if their
common prefix and common suffix together reach the length of the longer word less
one.  Words are laid out as padded code-point matrices, and blocks of words compare
column by column, all rows of one with all rows of the other.

Only words that can be partners meet.  The longer word is cut into three parts; the
edit lies in one of them, so the two others stand unchanged in both words.  Every word
is therefore filed under the text around each part, once for partners that are not
longer and once for partners with one code point more, and each pair is counted in the
file of the part that holds its edit.  A file of many words is dealt into blocks, and
every two blocks of it meet in a group of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.llm.groups import closed_batches
from featurewright.operators.order import materialize
from featurewright.session import ship_package

#: Latin letters with their accented forms.
LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: How many times more frequent than a variant its form has to be.
DOMINANCE = 10
PARTS = 3
BLOCK_WORDS = 4096
#: Rows that small groups are packed to before they are compared.
TILE = 64
#: Rows of a large group that are compared with all of it at once.
STRIP = 512


def word_occurrences(docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """Every run of Latin letters of at least ``least_length``, lower-cased in A-Z, as ``key`` and ``word``."""
    runs = F.regexp_extract_all(docs[text], F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    return docs.select(docs[key].alias(key), F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", UPPER, LOWER)
    )


def frequent_words(occurrences: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """The distinct words of a column ``word`` with their number ``n`` of occurrences; null words do not count."""
    long_enough = occurrences.where(F.length("word") >= least_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _filed(words: DataFrame) -> DataFrame:
    """Each word under the text around every part in which its partners may differ."""
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    border = lambda i: F.floor(F.col("longer") * i / PARTS).cast("int")
    cut = words.select("word", "n", longer).select("*", part).withColumns(
        {"start": border(F.col("part")), "stop": border(F.col("part") + 1)}
    )
    after = F.col("longer") - F.col("stop")
    around = [F.substring(F.col("word"), F.lit(1), F.col("start")), F.substring(F.col("word"), F.length("word") - after + 1, after)]
    return cut.where("start < stop").select(F.xxhash64("longer", "part", *around).alias("file"), "longer", "start", "stop", "word", "n")


def _code_points(words: list[str]) -> np.ndarray:
    """One row of code points for each word, padded with zeros."""
    return np.array(words, dtype=np.str_).view(np.uint32).reshape(len(words), -1)


def _agreement(one: np.ndarray, other: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """How many leading columns agree, for the pairs of rows that are asked for."""
    agreed, alive = np.zeros(asked.shape, np.int32), asked.copy()
    for a, b in zip(one.T, other.T, strict=True):
        alive &= a[:, None] == b[None, :]
        if not alive.any():
            break
        agreed += alive
    return agreed


def _near(rows: dict[str, np.ndarray], some: slice, points: np.ndarray, backwards: np.ndarray) -> np.ndarray:
    """Which rows of a tile are one edit away from each of ``some`` of its rows."""
    longer, length, group, side = rows["longer"], rows["length"], rows["meeting"], rows["side"]
    at = np.arange(len(longer))
    asked = (group[some, None] == group) & (at[some, None] != at)
    # Sides 0 and 1 are two blocks that meet; side 2 is a block that meets itself.
    asked &= (side[some, None] != side) | (side == 2)
    asked &= np.maximum(length[some, None], length) == longer
    if not asked.any():
        return asked
    before = _agreement(points[some], points, asked)
    asked &= (before >= rows["start"]) & (before < rows["stop"])
    return asked & (before + _agreement(backwards[some], backwards, asked) >= longer - 1)


def _tiles(group: np.ndarray) -> Iterator[slice]:
    """Slices of whole groups: small ones packed together, a large one alone."""
    start = 0
    for stop in [*(np.flatnonzero(group[1:] != group[:-1]) + 1), len(group)]:
        if stop - start >= TILE or stop == len(group):
            yield slice(start, stop)
            start = stop


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a group: how many words there are near, and the most frequent of them."""
    for table in closed_batches(batches, ["meeting"]):
        columns = {c: table[c].to_numpy() for c in ("meeting", "side", "longer", "start", "stop", "n")}
        spelt = table["word"].to_pylist()
        columns["length"] = np.array([len(w) for w in spelt])
        found: list[tuple[str, int, int, str]] = []
        for tile in _tiles(columns["meeting"]):
            rows, words = {c: v[tile] for c, v in columns.items()}, spelt[tile]
            points, backwards = _code_points(words), _code_points([w[::-1] for w in words])
            first = np.array(sorted(range(len(words)), key=lambda i: (-rows["n"][i], words[i])))
            for start in range(0, len(words), STRIP):
                near = _near(rows, slice(start, start + STRIP), points, backwards)
                some = np.flatnonzero(near.any(axis=1))
                best = first[near[np.ix_(some, first)].argmax(axis=1)]
                counts = near[some].sum(axis=1)
                found += [(words[start + i], int(k), int(rows["n"][j]), words[j]) for i, k, j in zip(some, counts, best, strict=True)]
        word, near, form_n, form = zip(*found, strict=True) if found else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(word, pa.string()), pa.array(near, pa.int64()), pa.array(form_n, pa.int64()), pa.array(form, pa.string())],
            names=["word", "near", "form_n", "form"],
        )


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For each ``word`` with words one edit away: their number, and the most frequent one with its ``n``.

    ``words`` holds distinct words and their frequency ``n``.  Ties go to the first in
    code-point order.
    """
    ship_package(words.sparkSession)
    filed = _filed(words)
    files = filed.groupBy("file").agg(F.ceil(F.count("*") / block_words).cast("int").alias("blocks"), F.count("*").alias("size"))
    shared = filed.join(files.where("size > 1"), "file").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    met = shared.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("file", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
        F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int")).alias("side"),
        "longer",
        "start",
        "stop",
        "word",
        "n",
    )
    compared = met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(
        _compare, "word string, near long, form_n long, form string"
    )
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return compared.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` reaches over ``form``, by joining ever longer jumps.

    Each form is several times as frequent as its variant, so chains and rounds are few.
    """
    spark = forms.sparkSession
    jumps = materialize(spark, forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = jumps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        jumped = jumps.join(onward, "root", "left")
        if jumped.where("further is not null").isEmpty():
            return jumps
        jumps = materialize(spark, jumped.select("word", F.coalesce("further", "root").alias("root")), "spelling")


def spelling_forms(words: DataFrame, dominance: int = DOMINANCE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The likely right spelling of each word of a table of distinct ``word`` and frequency ``n``.

    Returns for every word: ``form``, the most frequent word one edit away if that is at
    least ``dominance`` times as frequent, else null; ``root``, the word reached by
    following forms to the last, itself if it has none; ``n``; ``n_near``, the number of
    words one edit away; and ``form_n``, the frequency of the form.  An empty table
    gives an empty one; null words are left out; other columns are ignored.
    """
    words = materialize(words.sparkSession, words.where("word is not null").select("word", "n"), "spelling")
    near = near_words(words, block_words)
    chosen = F.col("form_n") >= dominance * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(chosen, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("form_n")).alias("form_n"),
    )
    found = materialize(words.sparkSession, found, "spelling")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``spelling_forms`` of all words of a table of documents; null and empty texts have none."""
    return spelling_forms(frequent_words(word_occurrences(docs, key, text)))
