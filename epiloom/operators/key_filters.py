"""Bloom filter prefiltering to isolate the few rows that a join or aggregation can affect.

The relevant keys are added to a Bloom filter, which every task applies to its input rows. The
filter has false positives but no false negatives, so candidates still go through the exact join or
aggregation, and only the remaining rows skip the shuffle. The input is scanned once per output.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from epiloom.operators.reuse import materialize, materialize_with_metric

# A key sets one bit in each 64-bit word of its block. The false positive rate is about 3%.
_WORD_COLUMNS = tuple(f"_word_{i}" for i in range(8))
KEYS_PER_BLOCK = 64

# Caps the broadcast size. Excess keys add false positives but never cause false negatives.
MOST_BLOCKS = 2**19


def split_matching(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible key matches with `other` and non-matches. Nulls compare equal."""
    cast_keys = (col(name).cast(rows.schema[name].dataType) for name in keys)
    return _split_by_bloom_filter(
        rows, keys, other.select(xxhash64(*cast_keys).alias("_hash")), other.count()
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible duplicates and rows with unique keys. Nulls compare equal.

    Only the key hashes are shuffled.
    """
    hash_counts = rows.groupBy(xxhash64(*keys).alias("_hash")).count()
    duplicate_hashes = hash_counts.filter(col("count") > 1).select("_hash")
    return _split_by_bloom_filter(
        rows, keys, *materialize_with_metric(duplicate_hashes, F.count("*"))
    )


def _split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` using a Bloom filter sized for `count` values of the `_hash` column."""
    block_id = pmod(
        xxhash64("_hash"), lit(min(count // KEYS_PER_BLOCK + 1, MOST_BLOCKS))
    )
    masks = {word: _bit_mask(i) for i, word in enumerate(_WORD_COLUMNS)}
    word_aggs = (bit_or(mask).alias(word) for word, mask in masks.items())
    bloom_filter = materialize(hashes.groupBy(block_id.alias("_block")).agg(*word_aggs))

    hashed = rows.withColumn("_hash", xxhash64(*keys)).withColumn("_block", block_id)
    probed = hashed.join(broadcast(bloom_filter), "_block", "left")
    is_candidate = reduce(
        and_, (zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    return probed.filter(is_candidate).select(*rows.columns), probed.filter(
        ~is_candidate
    ).select(*rows.columns)


def _bit_mask(word_idx: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright(_hash, {6 * word_idx}) & 63))")
