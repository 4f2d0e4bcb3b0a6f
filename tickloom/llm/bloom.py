"""A Bloom filter built with Spark and broadcast to tasks to prefilter join keys."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

# The filter is sized at 256 bits per key, up to this limit. Beyond it, the only cost is more false
# positives reaching the join.
MAX_FILTER_BITS = 1 << 27


def build_bloom_filter(
    df: DataFrame, key_column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter over the 64-bit hashes in `key_column` and return its membership test.

    Each 32-bit half of a hash sets one bit. The test has no false negatives.
    """
    mask = min(1 << (256 * df.count() + 64).bit_length(), MAX_FILTER_BITS) - 1
    hash_halves = array(col(key_column), shiftrightunsigned(key_column, 32))
    bit_index = col("half").bitwiseAND(mask)
    nonzero_words = (
        df.select(explode(hash_halves).alias("half"))
        .groupBy(shiftright(bit_index, 6).alias("cell"))
        .agg(bit_or(expr("shiftleft(1L, int(half & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros((mask + 1) // 64, np.int64)
    bitset[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset)

    def is_bit_set(hash_half: np.ndarray) -> np.ndarray:
        hash_half = hash_half.view(np.int64)
        return (
            broadcast_bitset.value[(hash_half & mask) >> 6] >> (hash_half & 63) & 1
        ).astype(bool)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        is_candidate = is_bit_set(hashes)
        is_candidate[is_candidate] = is_bit_set(hashes[is_candidate] >> 32)
        return is_candidate

    return might_contain
