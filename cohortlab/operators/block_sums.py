"""Sums of long vectors over all tasks.

Each task sums its rows into a few vectors, which may have millions of numbers (the
cells of a matrix, a gradient). They travel in blocks: a block of every vector
meets in one task, so the sum is spread over the cluster and neither a task nor the
driver has to hold all vectors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 4096
SCHEMA = "slot int, block int, values array<double>"

Vectors = dict[int, np.ndarray]


def _rows(slots, blocks, values: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)),
                                     pa.array(values))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(slots, np.int32)), pa.array(np.asarray(blocks, np.int32)), lists],
        names=["slot", "block", "values"])


def lists_of(column: pa.Array) -> Iterator[np.ndarray]:
    """The lists of an Arrow column without nulls, without copying them."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    ends = column.offsets.to_numpy() - column.offsets[0].as_py()
    return (flat[a:b] for a, b in zip(ends[:-1], ends[1:]))


def block_sums(rows: DataFrame, sums: Callable[[Iterator[pa.RecordBatch]], Vectors],
               finish: Callable[[Vectors], Vectors] = lambda block: block) -> DataFrame:
    """``(slot, block, values)``: the vectors that ``sums`` gives for each task, by
    slot, added up. ``finish`` sees one block of all slots and may derive others."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot, vector in sums(batches).items():
            n = -(-len(vector) // BLOCK)
            yield _rows(np.full(n, slot), np.arange(n), vector,
                        np.minimum(np.arange(1, n + 1) * BLOCK, len(vector)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, Vectors] = defaultdict(dict)
        for batch in batches:
            for slot, block, values in zip(batch["slot"].to_pylist(), batch["block"].to_pylist(),
                                           lists_of(batch["values"])):
                seen = total[block].get(slot)
                total[block][slot] = values.copy() if seen is None else seen + values
        for block in sorted(total):
            done = finish(total.pop(block))
            if done:
                yield _rows(list(done), np.full(len(done), block), np.concatenate(list(done.values())),
                            np.cumsum([len(v) for v in done.values()]))

    return rows.mapInArrow(partial, SCHEMA).repartition("block").mapInArrow(merge, SCHEMA)


def collect_vectors(blocks: DataFrame) -> Vectors:
    """Whole vectors by slot, on the driver: for results that it has room for."""
    table = blocks.toArrow().combine_chunks().sort_by([("slot", "ascending"), ("block", "ascending")])
    parts = defaultdict(list)
    for batch in table.to_batches():
        for slot, values in zip(batch["slot"].to_pylist(), lists_of(batch["values"])):
            parts[slot].append(values)
    return {slot: np.concatenate(values) for slot, values in parts.items()}
