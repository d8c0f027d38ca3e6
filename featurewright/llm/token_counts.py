"""Token counts of whole texts under a byte-level BPE vocabulary.

Most pre-tokens of a text are themselves entries of the vocabulary.  Before any
text is read, the model is asked which entries it really encodes as one token
(some are never reached by its merges).  Pre-tokens found there count as one;
only the others are merged, once for each distinct one.
"""

from __future__ import annotations

import json
import re

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import regex

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from featurewright.session import ship_package

#: How byte-level BPE cuts text before merging.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pre-tokens outside the vocabulary whose counts a worker remembers at once.
REMEMBERED = 400_000


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceCounts(dict):
    """Tokens in each pre-token: one for proven vocabulary entries, merged on demand for the rest."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.letters = _byte_letters()
        byte_of = {c: b for b, c in self.letters.items()}
        for entry in tokenizer.get_vocab(with_added_tokens=False):
            piece = bytes(byte_of[c] for c in entry if c in byte_of).decode("utf-8", "replace")
            whole = PRE_TOKEN.fullmatch(piece) and self._mapped(piece) == entry
            if whole and len(self.model.tokenize(entry)) == 1:
                self[piece] = 1
        self.proven = dict(self)

    def _mapped(self, piece: str) -> str:
        return "".join(map(self.letters.__getitem__, piece.encode("utf-8", "surrogatepass")))

    def __missing__(self, piece: str) -> int:
        if len(self) > len(self.proven) + REMEMBERED:
            self.clear()
            self.update(self.proven)
        self[piece] = n = len(self.model.tokenize(self._mapped(piece)))
        return n


class TokenCounter:
    """Counts tokens as the tokenizer library does without adding begin or end tokens."""

    def __init__(self, definition: str):
        steps, added = json.loads(definition), json.loads(definition)["added_tokens"]
        cut = steps["pre_tokenizer"] or {}
        plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        if not plain or steps["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in added)) if added else None
        self.pieces = PieceCounts(Tokenizer.from_str(definition))

    def count(self, text: str | None) -> int:
        parts = self.special.split(text or "") if self.special else [text or ""]
        found = (sum(map(self.pieces.__getitem__, PRE_TOKEN.findall(part))) for part in parts)
        return len(parts) - 1 + sum(found)


@lru_cache(1)
def _counter(definition: Broadcast) -> TokenCounter:
    """Built once in each worker process."""
    return TokenCounter(definition.value)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_tokens`` to the columns ``carry`` of ``docs`` (all by default).

    ``tokenizer_file`` is a byte-level BPE definition on the driver.  Whole texts
    are counted, without truncation; strings of special tokens inside a text count
    as one token each.  Null and empty texts have none; an input column named
    ``n_tokens`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    columns = [c for c in (carry or docs.columns) if c != "n_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = pa.array([_counter(definition).count(x.as_py()) for x in batch[text]], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), n], names=[*columns, "n_tokens"])

    fields = [f for c in columns for f in docs.schema.fields if f.name == c]
    needed = list(dict.fromkeys([*columns, text]))
    return docs.select(*[docs[c] for c in needed]).mapInArrow(count, StructType(fields).add("n_tokens", "long"))
