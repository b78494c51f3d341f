"""A Bloom filter built with Spark from a column of 64-bit hashes and probed in tasks with NumPy.

The filter grows with the key count up to `MAX_BITS`, which bounds the data collected and broadcast. Beyond that limit
the false positive rate increases, but there are never false negatives.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

MIN_BITS, MAX_BITS = 1 << 25, 1 << 29
# Together these give a false positive rate below one in a million.
BITS_PER_KEY, PROBES = 64, 6


def build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a single column of non-null hashes."""
    num_bits = min(
        max(1 << (BITS_PER_KEY * hashes.count()).bit_length(), MIN_BITS), MAX_BITS
    )
    first_bit = hashes[0].bitwiseAND(num_bits - 1)
    stride = shiftright(hashes[0], 32).bitwiseOR(1)
    bit_positions = (
        (first_bit + probe * stride).bitwiseAND(num_bits - 1).cast("int")
        for probe in range(PROBES)
    )
    bits = hashes.select(explode(array(*bit_positions)).alias("bit"))
    words = (
        bits.groupBy(expr("bit div 64 AS cell"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[words["cell"].to_numpy()] = words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitset)


def probe_bloom_filter(bloom_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the filter might contain."""
    bitset = bloom_filter.value
    indices = np.arange(len(hashes))
    for probe in range(PROBES):
        bit_positions = (hashes + probe * (hashes >> 32 | 1) if probe else hashes) & (
            64 * len(bitset) - 1
        )
        hits = np.flatnonzero(bitset[bit_positions >> 6] >> (bit_positions & 63) & 1)
        indices, hashes = indices[hits], hashes[hits]
    return indices
