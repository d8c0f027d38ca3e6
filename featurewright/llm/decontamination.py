"""Benchmark decontamination with one Aho-Corasick automaton.

Every window of ten words of every benchmark item, normalised, is a pattern.
Each document is normalised in the same way and scanned once, whatever the
number of patterns; the words that a match covers are mapped back to character
offsets of the original text.
"""

from __future__ import annotations

import re

from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurewright.operators.order import materialize
from featurewright.session import ship_package

WINDOW = 10
#: Benchmark text that one automaton takes; more is scanned for in further passes.
BLOCK_BYTES = 8 << 20

#: A word in the original text, before lower-casing.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: A-Z become a-z; all other ASCII characters but digits and letters become spaces.
PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
LEAK = "leak struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: array<struct<start: int, end: int>>>"
LEAK_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("item_ids", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text: digits, ASCII letters and all other characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


def _phrase(words: Sequence[bytes]) -> str:
    """Words between single spaces, one character a byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _automaton(items: Sequence[tuple[str, str]], window: int) -> ahocorasick.Automaton | None:
    patterns: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            patterns.setdefault(_phrase(part), (len(part), set()))[1].add(item_id)
    if not patterns:
        return None
    found = ahocorasick.Automaton()
    for phrase, value in patterns.items():
        found.add_word(phrase, value)
    found.make_automaton()
    return found


def _scan(text: str | None, patterns: ahocorasick.Automaton | None) -> tuple[int, np.ndarray, set[str]]:
    """Number of words; the places of those inside a match; the items matched."""
    words = words_of(text)
    phrase = _phrase(words)
    matches = list(patterns.iter(phrase)) if patterns and words else []
    if not matches:
        return len(words), np.empty(0, np.int64), set()
    spaces = np.flatnonzero(np.frombuffer(phrase.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(spaces, [end for end, _ in matches])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, last - [n for _, (n, _) in matches], 1)
    np.add.at(edges, last, -1)
    return len(words), np.flatnonzero(np.cumsum(edges[:-1])), set().union(*(ids for _, (_, ids) in matches))


def _original_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets in ``text`` of the runs of neighbouring words in ``hit``."""
    words = [m.span() for m in WORD.finditer(text)]
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return [{"start": words[r[0]][0], "end": words[r[-1]][1]} for r in runs]


def _hit_words(text: str, spans: list[dict[str, int]]) -> set[int]:
    """The places of the words inside ``spans``."""
    return {
        i for i, m in enumerate(WORD.finditer(text)) if any(s["start"] <= m.start() < s["end"] for s in spans)
    }


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    carry: Sequence[str] | None = None,
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Find the words of each document that lie inside a window of a benchmark item.

    A window is ``window`` consecutive words of an item; an item with fewer words
    is one window.  Returns the columns ``carry`` (all by default) and ``leak``:
    ``n_words``, ``n_hit`` (words inside a match), ``item_ids`` (items matched, as
    sorted strings) and ``spans`` (character offsets in the original text).  An
    input column named ``leak`` is replaced.  Null and empty texts have no words;
    items without an id or without words match nothing; repeated items count once.
    A benchmark larger than one automaton may hold is scanned for in several passes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    carried = [c for c in (carry or docs.columns) if c != "leak"]
    items = benchmark.select(benchmark[item_key].cast("string").alias("id"), benchmark[item_text].alias("text"))
    items = items.dropna().distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    needed = list(dict.fromkeys([*carried, text]))
    found = docs.select(*[F.col(f"`{c}`") for c in needed])
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        patterns = spark.sparkContext.broadcast([(r["id"], r["text"]) for r in part.collect()])
        columns = carried if block == blocks - 1 else needed
        fields = [f for c in columns for f in found.schema.fields if f.name == c]
        schema = StructType(fields + StructType.fromDDL(LEAK).fields)
        found = found.mapInArrow(_scanner(patterns, text, columns, window, first=block == 0), schema)
        if block < blocks - 1:
            found = materialize(spark, found, "leaks")
    return found


@lru_cache(1)
def _patterns(items: Broadcast, window: int) -> ahocorasick.Automaton | None:
    """Built once in each worker process."""
    return _automaton(items.value, window)


def _scanner(items: Broadcast, text: str, columns: list[str], window: int, first: bool):
    def leak(body: str | None, earlier: dict | None) -> dict:
        n_words, hit, ids = _scan(body, _patterns(items, window))
        if earlier and earlier["n_hit"]:
            hit = np.array(sorted({*hit.tolist(), *_hit_words(body, earlier["spans"])}))
            ids |= set(earlier["item_ids"])
        spans = _original_spans(body, hit) if len(hit) else []
        return {"n_words": n_words, "n_hit": len(hit), "item_ids": sorted(ids), "spans": spans}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earlier = [None] * len(batch) if first else batch["leak"].to_pylist()
            leaks = [leak(body.as_py(), e) for body, e in zip(batch[text], earlier, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(leaks, LEAK_ARROW)], names=[*columns, "leak"]
            )

    return scan
