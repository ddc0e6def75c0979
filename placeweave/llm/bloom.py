"""A size-bounded Bloom filter for map-side filtering before a join or count.

There are no false negatives. An undersized filter produces more false positives, which costs time
but does not affect results.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.workspace import get_broadcast_threshold

# A hash's top bits select a filter word; the six bits at each of these shifts select a bit in it.
_BIT_SHIFTS = (8, 14, 20)


def build_bloom_filter(hashes: DataFrame, count: int) -> Broadcast:
    """Build and broadcast a Bloom filter from a single-column DataFrame of ``count`` hashes.

    The filter has about one 64-bit word per hash, capped at a quarter of the broadcast threshold.
    """
    spark = hashes.sparkSession
    index_bits = max(
        min(2 * count, get_broadcast_threshold(spark) // 32).bit_length() - 1, 1
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_index = F.shiftrightunsigned("hash", 64 - index_bits)
    nonzero_words = (
        hashes.toDF("hash")
        .groupBy(word_index)
        .agg(F.bit_or(F.expr(mask_expr)))
        .toArrow()
    )
    words = np.zeros(1 << index_bits, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return spark.sparkContext.broadcast(words.view(np.uint64))


def probe_bloom_filter(hashes: np.ndarray, sieve: Broadcast) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter ``sieve``."""
    words = sieve.value
    probed_words = words[(hashes >> 65 - len(words).bit_length()).view(np.int64)]
    candidates = np.flatnonzero(probed_words)
    for shift in _BIT_SHIFTS:
        candidates = candidates[
            probed_words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates
