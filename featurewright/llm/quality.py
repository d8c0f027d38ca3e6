"""A quality classifier trained without labels.

Simple rules vote on each document: good, bad or no opinion.  From how often every
combination of votes occurs in the whole corpus, expectation-maximisation estimates
how reliable each rule is and how likely each combination means a good document.
These probabilities train a linear scorer over hashed character patterns, which
then judges every document, also where the rules have no opinion.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurewright.llm.shingles import mix, slices, word_hashes
from featurewright.operators.order import materialize
from featurewright.session import ship_package

#: Documents that the scorer is trained on at most, about.
TRAINING_ROWS = 20_000
FEATURES = 1024
#: Probability from which a document counts as good.
KEPT = 0.5
RULES = 5
BAD, NONE, GOOD = 0, 1, 2
#: A rule is written to call at most this share of good documents bad.
FALSE_ALARMS = 0.02

LOWER, UPPER, DIGIT, SPACE, LINE_END = 1, 2, 3, 4, 5
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
ORDINARY = b".,;:'\"?!()-"


def _byte_classes() -> np.ndarray:
    """Letters by case, digits, spaces and line ends; every punctuation mark is a class of its own."""
    classes = np.zeros(256, np.int32)
    classes[48:58], classes[65:91], classes[97:123], classes[128:] = DIGIT, UPPER, LOWER, LOWER
    classes[[9, 32]], classes[[10, 13]] = SPACE, LINE_END
    classes[list(PUNCTUATION)] = LINE_END + 1 + np.arange(len(PUNCTUATION))
    return classes


_CLASSES = _byte_classes()
#: The feature that each pattern of three classes is hashed to.
_SLOTS = (mix(np.arange(1 << 18, dtype=np.uint64)) % np.uint64(FEATURES - 1)).astype(np.int32)


def _classes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The class of every byte, and where each text begins and ends."""
    texts = texts.fill_null("").cast(pa.large_binary())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return _CLASSES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]], edges - edges[0]


def _before(values: np.ndarray, edges: np.ndarray, first: int = 0) -> np.ndarray:
    """The value before each place; ``first`` where a text begins."""
    found = np.roll(values, 1)
    found[edges[:-1][np.diff(edges) > 0]] = first
    return found


def _after(values: np.ndarray, edges: np.ndarray, last: int = 0) -> np.ndarray:
    """The value after each place; ``last`` where a text ends."""
    found = np.roll(values, -1)
    found[edges[1:][np.diff(edges) > 0] - 1] = last
    return found


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of ``values`` within each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[edges])


def _word_totals(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and those that repeat the word before them."""
    of, words = word_hashes(texts)
    again = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    return np.bincount(of, minlength=len(texts)), np.bincount(of[1:][again], minlength=len(texts))


def _vote(share: np.ndarray, good: float, bad: float) -> np.ndarray:
    """Good up to one limit, bad from another; no opinion between them."""
    return np.where(share <= good, GOOD, np.where(share >= bad, BAD, NONE))


def rule_votes(texts: pa.Array) -> np.ndarray:
    """A row of votes for each text, one a rule, for any language: symbols, capitals, runs of
    punctuation, repeated words, and sentences of a usual length."""
    classes, edges = _classes(texts)
    marks = classes > LINE_END
    odd = marks & ~np.isin(classes, _CLASSES[list(ORDINARY)])
    runs = marks & ~_before(marks, edges) & _after(marks, edges)
    following = _after(classes, edges, LINE_END)
    ends = np.isin(classes, _CLASSES[list(b".?!")]) & ((following == SPACE) | (following == LINE_END))
    words, again = _word_totals(texts)
    letters = np.maximum(_sums((classes == LOWER) | (classes == UPPER), edges), 1)
    sentences = _sums(ends, edges) / np.maximum(words, 1)
    usual = np.where((sentences >= 0.01) & (sentences <= 0.4), GOOD, BAD)
    return np.stack(
        [
            _vote(_sums(odd, edges) / np.maximum(np.diff(edges), 1), 0.02, 0.06),
            _vote(_sums(classes == UPPER, edges) / letters, 0.1, 0.3),
            _vote(_sums(runs, edges) / np.maximum(words, 1), 0.05, 0.25),
            _vote(again / np.maximum(words, 1), 0.04, 0.15),
            np.where(words < 40, NONE, usual),
        ],
        axis=1,
    )


def vote_codes(texts: pa.Array) -> np.ndarray:
    """The votes on each text as one number, a base-3 digit for each rule."""
    return (rule_votes(texts) @ 3 ** np.arange(RULES)).astype(np.int32)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch["text"]):
            yield pa.RecordBatch.from_arrays([pa.array(vote_codes(batch["text"].slice(start, end - start)))], names=["votes"])


def combine_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that each combination of votes means a good document.

    ``votes`` has a row for each combination and a column for each rule.  Faults differ
    in kind, so bad documents form one class for each rule, next to the class of good
    ones; how each rule votes on each class is estimated, with overlaps and errors.
    """
    cast = (votes[:, :, None] == np.arange(3)).astype(float)
    belongs = np.column_stack([np.where(cast[:, :, BAD].any(axis=1), 0.0, 1.0), cast[:, :, BAD]]) + 0.01
    belongs /= belongs.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        weight = belongs * counts[:, None]
        chance = np.einsum("pc,prv->crv", weight, cast) + 0.01
        chance /= chance.sum(axis=2, keepdims=True)
        chance[0, :, BAD] = np.minimum(chance[0, :, BAD], FALSE_ALARMS)
        fit = np.log(weight.sum(axis=0) + 0.01) + np.einsum("prv,crv->pc", cast, np.log(chance))
        now = np.exp(fit - fit.max(axis=1, keepdims=True))
        now /= now.sum(axis=1, keepdims=True)
        moved, belongs = np.abs(now - belongs).max(), now
        if moved < 1e-6:
            break
    return belongs[:, 0]


def _patterns(classes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The hashed feature of the three bytes that end at each place."""
    one = _before(classes, edges)
    return _SLOTS[classes + (one << 6) + (_before(one, edges) << 12)]


def pattern_shares(texts: pa.Array) -> np.ndarray:
    """Features of each text: shares of hashed three-character patterns, and last of repeated words."""
    classes, edges = _classes(texts)
    of = np.repeat(np.arange(len(texts)) * FEATURES, np.diff(edges))
    found = np.bincount(of + _patterns(classes, edges), minlength=len(texts) * FEATURES).reshape(-1, FEATURES)
    shares = found / np.maximum(np.diff(edges), 1)[:, None]
    words, again = _word_totals(texts)
    shares[:, -1] = again / np.maximum(words, 1)
    return shares


def pattern_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """``pattern_shares(texts) @ weights`` without the features in between."""
    classes, edges = _classes(texts)
    words, again = _word_totals(texts)
    # Each text is summed on its own, so its score does not depend on the texts read with it.
    shown = np.add.reduceat(np.append(weights[_patterns(classes, edges)], 0.0), edges[:-1]) if len(texts) else np.zeros(0)
    shown = np.where(np.diff(edges) > 0, shown, 0.0) / np.maximum(np.diff(edges), 1)
    return shown + weights[-1] * again / np.maximum(words, 1)


def _features(good: np.ndarray):
    """Features of each text, with the probability in ``good`` that its votes give it."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                texts = batch["text"].slice(start, end - start)
                values = pa.array(pattern_shares(texts).ravel())
                rows = pa.FixedSizeListArray.from_arrays(values, FEATURES).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(good[vote_codes(texts)]), rows], names=["good", "shares"])

    return describe


def _scorer(weights: np.ndarray, intercept: float, text: str, columns: list[str]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch[text]):
                part = batch.slice(start, end - start)
                odds = pattern_scores(part[text], weights) + intercept
                chance = 1 / (1 + np.exp(-odds.clip(-50, 50)))
                empty = [not (x.as_py() or "").strip() for x in part[text]]
                scores = pa.array(np.where(empty, 0.0, chance))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in columns), scores], names=[*columns, "quality"])

    return score


def score_quality(
    docs: DataFrame, text: str = "text", key: str = "doc_id", carry: Sequence[str] | None = None, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Add ``quality``, the probability that a document is good, to the columns ``carry`` (all by default).

    Votes are counted over all documents; the scorer is trained on a sample of about
    ``training_rows`` of them, drawn by a hash of ``key``, or of the text where the key is null.  Repeated rows count
    and are scored like any others.  Null and blank texts score 0.
    If the rules see only good or only bad documents, the sample has one class and all
    scores follow it.  An input column named ``quality`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    columns = [c for c in (carry or docs.columns) if c != "quality"]
    texts = docs.select(F.coalesce(docs[key].cast("string"), docs[text]).alias("id"), docs[text].alias("text"))
    texts = texts.where(F.trim("text") != "")
    judged = texts.select("text").mapInArrow(_judge, "votes int")
    counts = sorted((r["votes"], r["count"]) for r in judged.groupBy("votes").count().collect())
    chosen = [docs[c] for c in dict.fromkeys([*columns, text])]
    fields = StructType([f for c in columns for f in docs.schema.fields if f.name == c]).add("quality", "double")
    if not counts:
        return docs.select(*chosen).mapInArrow(_scorer(np.zeros(FEATURES), 0.0, text, columns), fields)

    codes, sizes = (np.array(x) for x in zip(*counts, strict=True))
    good = np.zeros(3**RULES)
    good[codes] = combine_votes(codes[:, None] // 3 ** np.arange(RULES) % 3, sizes)
    share = min(1.0, training_rows / sizes.sum())
    drawn = F.pmod(F.xxhash64("id", F.lit("training")), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = texts.where(drawn).select("text").mapInArrow(_features(good), "good double, shares array<double>")
    # The sample is bounded.  Sums of two sorted partitions are the same whichever ends first, and so are the scores.
    sample = materialize(spark, sample, "quality").repartition(2, "good", "shares").sortWithinPartitions("good", "shares")
    # A document counts as good and as bad, weighted by the probability of each.
    classes = F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label")
    rows = sample.select(array_to_vector("shares").alias("features"), "good", classes)
    rows = rows.withColumn("weight", F.when(F.col("label") == 1, F.col("good")).otherwise(1 - F.col("good")))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=200).fit(rows)
    return docs.select(*chosen).mapInArrow(_scorer(model.coefficients.toArray(), model.intercept, text, columns), fields)
