"""Groups of rows in a sorted Arrow stream, many to a batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[list[pa.Table]]:
    """Cut a stream that is sorted by ``keys`` into lists of complete groups."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        of = np.stack([table[k].to_numpy() for k in keys])
        edges = [0, *(np.flatnonzero((of[:, 1:] != of[:, :-1]).any(axis=0)) + 1)]
        yield [table.slice(i, j - i) for i, j in zip(edges, edges[1:], strict=False)]
        rest = table.slice(edges[-1])
    if rest is not None:
        yield [rest]


def closed_batches(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream that is sorted by ``keys`` into tables that end where a group ends."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        of = np.stack([table[k].to_numpy() for k in keys])
        last = int(np.flatnonzero((of != of[:, -1:]).any(axis=0)).max(initial=-1)) + 1 if len(table) else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None and len(rest):
        yield rest
