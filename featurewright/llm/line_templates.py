"""Lines that recur across documents, found with a fixed-depth template tree.

Lines with the same words and numbers recur together; the shorter they are, the more
documents it takes, as short lines also coincide by chance.  Code, dialogue and lists
share many short lines that belong where they stand, so a line of fewer than eight
words is a notice only if it nearly always opens or closes a text, and one or two words
never are.  From five words on, numbers may differ.  In longer lines a name or two may vary too: a line is filed by
its number of words and its leading words; within a leaf, lines that agree on every fourth word,
for one of the four ways to count them off, may follow one template, and those that
have most of its commonest words in their places do.  A template found in enough
different documents is boilerplate: its first document keeps it, and it is dropped
from all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.llm.shingles import mix, slices, word_hashes
from featurewright.operators.order import materialize
from featurewright.session import ship_package

LEADING = 3
PARTS = 4
#: Words from which on numbers may differ.
LEAST_WORDS = 5
#: In shorter lines every word counts: 'I do not like it' and 'I do not want it' are no template.
LEAST_VARIED = 8
#: Share of the words after the leading ones that a line has in common with its template.
COMMON = 2 / 3
#: Documents that share a template; equal texts count as one document.
LEAST_DOCUMENTS = 3
#: Documents that share a line with all its numbers, by the least number of words and numbers in it.
LEAST_EQUAL = {3: 10, LEAST_WORDS: LEAST_DOCUMENTS, 10: 2}
#: Share of a short line's places that open or close a text.
OUTERMOST = 0.9

LINE = "id long, body long, line int, equal long, least int, telling boolean, same long, leaf long, parts array<long>, words array<int>"


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of each line's values."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[edges[1:]] - sums[edges[:-1]]


def _places(line_of: np.ndarray, words: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each line's number of words and first word, and each word's place in its line and hash there."""
    n = np.bincount(line_of, minlength=lines)
    edges = np.concatenate([[0], np.cumsum(n)])
    place = np.arange(len(words)) - edges[line_of]
    return n, edges, place, mix(words + mix(place.astype(np.uint64)))


def _outermost(text_of: np.ndarray, written: np.ndarray) -> np.ndarray:
    """Whether each line is the first or the last written line of its text."""
    found = np.zeros(len(text_of), bool)
    at = np.flatnonzero(written)
    new = text_of[at][1:] != text_of[at][:-1]
    found[at[np.concatenate([[True], new])[: len(at)]]] = True
    found[at[np.concatenate([new, [True]])[: len(at)]]] = True
    return found


def file_lines(texts: pa.Array) -> pa.Table:
    """Each line of three or more words and numbers that has a letter or five numbers: its text's place and its number there.

    With it go a hash of its words and numbers, the documents it takes for them to
    recur, whether its length or place tells that it may be a notice, and, from five
    words on, a hash of the words alone.  Lines that may vary also have their leaf, a
    hash for each part of the words after the leading ones, and these words in short.
    """
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    starts = lines.offsets.to_numpy() - lines.offsets[0].as_py()
    n_all, edges, _, placed = _places(*word_hashes(lines.flatten()), starts[-1])
    equal = mix(_sums(placed, edges) + n_all.astype(np.uint64) + np.uint64(1 << 32))
    least = np.array([0, *LEAST_EQUAL.values()])[np.searchsorted(list(LEAST_EQUAL), n_all, side="right")]
    line_of, words = word_hashes(lines.flatten(), digits=False)
    n, edges, place, placed = _places(line_of, words, starts[-1])
    same = mix(_sums(placed, edges) + n.astype(np.uint64))
    varied = n >= LEAST_VARIED
    leaf = n.astype(np.uint64)
    for i in range(LEADING):
        leaf[varied] = mix(leaf[varied] + words[edges[:-1][varied] + i])
    after = place - LEADING
    parts = [mix(leaf + _sums(np.where((after >= 0) & (after % PARTS == i), placed, np.uint64(0)), edges) + np.uint64(i)) for i in range(PARTS)]
    held = varied[line_of] & (after >= 0)
    listed = lambda values, sizes: pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values), mask=pa.array(~varied)
    )
    text_of = np.searchsorted(starts, np.arange(len(n)), side="right") - 1
    table = pa.table({
        "text": text_of,
        "line": (np.arange(len(n)) - starts[text_of]).astype(np.int32),
        "equal": equal.view(np.int64),
        "least": least.astype(np.int32),
        "telling": (n_all >= LEAST_VARIED) | _outermost(text_of, n > 0),
        "same": pa.array(same.view(np.int64), mask=n < LEAST_WORDS),
        "leaf": pa.array(leaf.view(np.int64), mask=~varied),
        "parts": listed(np.stack(parts, axis=1)[varied].view(np.int64).ravel(), varied * PARTS),
        "words": listed((words[held] >> np.uint64(48)).astype(np.int32), varied * np.maximum(n - LEADING, 0)),
    })
    return table.filter(pa.array((n_all >= min(LEAST_EQUAL)) & ((n > 0) | (n_all >= LEAST_WORDS))))


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch["text"]):
            part = batch.slice(start, end - start)
            filed = file_lines(part["text"]).combine_chunks()
            rows = pa.Table.from_batches([part.select(["id", "body"])]).take(filed["text"])
            for name in filed.column_names[1:]:
                rows = rows.append_column(name, filed[name])
            yield from rows.combine_chunks().to_batches()


def _varied_templates(lines: DataFrame) -> DataFrame:
    """The templates (``template``) that lines with different words follow, by the hash of those words (``same``)."""
    spark = lines.sparkSession
    # Most leaves hold lines with the same words only; they are left out before lines are compared.
    leaves = lines.where("leaf is not null").groupBy("leaf").agg(F.min("same").alias("least"), F.max("same").alias("most"))
    shared = lines.join(leaves.where("least < most").select("leaf"), "leaf")
    kinds = shared.groupBy("same").agg(
        F.count_distinct("body").alias("n"), F.any_value("parts").alias("parts"), F.any_value("words").alias("words")
    )
    kinds = materialize(spark, kinds, "line_templates")
    filed = kinds.select("same", "n", F.explode("parts").alias("template"))
    several = filed.groupBy("template").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    several = several.where((F.col("kinds") > 1) & (F.col("n") >= LEAST_DOCUMENTS)).select("template")
    filed = filed.join(several, "template").join(kinds.select("same", "words"), "same")
    filed = materialize(spark, filed, "line_templates")
    common = (
        filed.select("template", "n", F.posexplode("words").alias("place", "word"))
        .groupBy("template", "place", "word")
        .agg(F.sum("n").alias("n"))
        .groupBy("template", "place")
        .agg(F.max_by("word", F.struct("n", "word")).alias("word"))
        .groupBy("template")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("common"))
    )
    agreed = F.size(F.filter(F.zip_with("words", "common", lambda a, b: a == b), lambda x: x))
    return filed.join(common, "template").where(agreed >= COMMON * F.size("words")).select("same", "template")


def _without(text: str, dropped: str) -> Column:
    """The lines of a text but for the numbers in ``dropped``: the runs between them, each copied once."""
    lines = F.split(text, "\n")
    borders = F.concat(F.array(F.lit(-1)), F.array_sort(dropped), F.array(F.size(lines)))
    runs = lambda cut: F.transform(
        F.sequence(F.lit(0), F.size(cut["borders"]) - 2),
        lambda i: F.slice(cut["lines"], cut["borders"][i] + 2, cut["borders"][i + 1] - cut["borders"][i] - 1),
    )
    # As a lambda's argument the text is split once, not once for each run.
    return F.flatten(F.transform(F.array(F.struct(lines.alias("lines"), borders.alias("borders"))), runs)[0])


def drop_recurring_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove lines whose template recurs across documents.

    Returns the input columns, ``text`` without those lines, and ``n_dropped``, the
    number of lines removed; an input column with this name is replaced.  The
    document with the smallest key keeps a recurring line, as often as it has it.
    Null and empty texts stay as they are; rows that share a key are one document;
    rows without a key are never changed.  Keys are long values.
    """
    spark = docs.sparkSession
    ship_package(spark)
    body = F.xxhash64(docs[text])
    texts = docs.select(docs[key].cast("long").alias("id"), body.alias("body"), docs[text].alias("text"))
    lines = materialize(spark, texts.where("id is not null").mapInArrow(_file, LINE), "line_templates")
    under = lambda template, least: F.struct(F.col(template).alias("template"), least.alias("least"))
    keys = F.array(under("equal", F.col("least")), under("same", F.lit(LEAST_DOCUMENTS)))
    alike = lines.select("id", "body", "line", "telling", F.inline(keys)).where("template is not null")
    shared = alike.groupBy("template").agg(F.min("body").alias("low"), F.max("body").alias("high")).where("low < high")
    alike = alike.join(shared.select("template"), "template").select("id", "body", "line", "telling", "template", "least")
    varied = lines.join(_varied_templates(lines), "same")
    varied = varied.select("id", "body", "line", "telling", "template", F.lit(LEAST_DOCUMENTS))
    found = materialize(spark, alike.union(varied), "line_templates")
    recurring = (
        found.groupBy("template")
        .agg(
            F.min("id").alias("first"),
            F.count_distinct("body").alias("documents"),
            F.max("least").alias("least"),
            F.avg(F.col("telling").cast("int")).alias("telling"),
        )
        .where((F.col("documents") >= F.col("least")) & (F.col("telling") >= OUTERMOST))
        .select("template", "first")
    )
    dropped = (
        found.join(recurring, "template")
        .where("id != first")
        .groupBy(F.col("id").alias("of"), F.col("body").alias("of_body"))
        .agg(F.collect_set("line").alias("dropped"))
    )
    kept = [c for c in docs.columns if c not in (text, "n_dropped")]
    return (
        docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), docs[key].alias("id"), body.alias("body"), docs[text].alias("text"))
        .join(dropped, (F.col("id") == F.col("of")) & (F.col("body") == F.col("of_body")), "left")
        .select(
            "row.*",
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(_without("text", "dropped"), "\n")).alias(text),
            F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
        )
    )
