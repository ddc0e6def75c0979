"""A count-min sketch (Cormode and Muthukrishnan, 2005) for detecting probable duplicates.

The sketch grows with its input, so it is never collected on one machine. Its rows are split into
blocks of 64 counters, and each item maps to one counter per row within a single block. Each
partition builds a sparse local sketch, and these are merged by shard. Counters saturate at two.
Collisions can only increase a counter, so there are no false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.llm.support import to_list_array, build_lookup
from placeweave.workspace import MaterializedTable

_DEPTH = 3
_BLOCK_WIDTH = 64
_BLOCK_CELLS = _DEPTH * _BLOCK_WIDTH
_SHARD_BLOCKS = 1 << 13
_SHARD_CELLS = _SHARD_BLOCKS * _BLOCK_CELLS
_BATCHES_PER_SKETCH = 50
_ROW_COLUMNS = [f"row{row}" for row in range(_DEPTH)]


def filter_probable_duplicates(
    items: MaterializedTable, key_column: str, counters_per_item: float = 4.0
) -> DataFrame:
    """Return the rows whose ``key_column`` value has an estimated count of at least two.

    Every row with a duplicate key is returned. At the default sketch width, the false positive rate
    is about 1 in 70.
    """
    n_blocks = max(1, math.ceil(items.rows * counters_per_item / _BLOCK_WIDTH))
    block = F.pmod(F.xxhash64(key_column), F.lit(n_blocks))
    cells = [
        block * _BLOCK_CELLS + row * _BLOCK_WIDTH + _counter_index(key_column, row)
        for row in range(_DEPTH)
    ]
    merged_sketch = (
        items.frame.select(F.array(*cells))
        .mapInArrow(
            _build_partition_sketch, "shard long, cells array<int>, counts array<byte>"
        )
        .groupBy("shard")
        .applyInArrow(
            _merge_shard_sketches,
            ", ".join(f"{name} long" for name in ["block", *_ROW_COLUMNS]),
        )
    )
    items_with_block = MaterializedTable(
        items.frame.withColumn("block", block), items.metrics
    )
    probed = build_lookup(merged_sketch, "block").join(items_with_block)
    saturated_bits = [
        F.bit_get(name, _counter_index(key_column, row))
        for row, name in enumerate(_ROW_COLUMNS)
    ]
    return probed.filter(F.least(*saturated_bits) == 1).select(items.frame.columns)


def _counter_index(key_column: str, row: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(row), key_column), F.lit(_BLOCK_WIDTH)).cast("int")


def _build_partition_sketch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero counters, one row per shard. A large partition yields several sketches."""
    for batch_group in batched(batches, _BATCHES_PER_SKETCH):
        cell_indices = np.concatenate(
            [batch.column(0).flatten().to_numpy() for batch in batch_group]
        )
        cells, counts = np.unique(cell_indices, return_counts=True)
        shards, shard_sizes = np.unique(cells // _SHARD_CELLS, return_counts=True)
        yield pa.record_batch(
            {
                "shard": shards,
                "cells": to_list_array(
                    (cells % _SHARD_CELLS).astype(np.int32), shard_sizes
                ),
                "counts": to_list_array(
                    np.minimum(counts, 2).astype(np.int8), shard_sizes
                ),
            }
        )


def _merge_shard_sketches(sketches: pa.Table) -> pa.Table:
    """Merge a shard's sketches into blocks, with one bitmask of saturated counters per sketch row."""
    cells, counts = (
        sketches[name].combine_chunks().flatten() for name in ("cells", "counts")
    )
    is_saturated = np.bincount(cells.to_numpy(), counts.to_numpy(), _SHARD_CELLS) >= 2
    bitmasks = (
        np.packbits(is_saturated, bitorder="little")
        .view("<i8")
        .reshape(_SHARD_BLOCKS, _DEPTH)
    )
    candidate_blocks = np.flatnonzero(bitmasks.all(axis=1))
    block_offset = sketches["shard"][0].as_py() * _SHARD_BLOCKS
    return pa.table(
        [block_offset + candidate_blocks, *bitmasks[candidate_blocks].T],
        ["block", *_ROW_COLUMNS],
    )
