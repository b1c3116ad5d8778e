"""Bloom filter joins that avoid shuffling most rows when few of them match.

When a table is too large to broadcast, a Bloom filter of its keys is broadcast instead. The filter
only determines which rows are shuffled for the exact join; it never changes the result.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.plans.settings import BROADCAST_ROWS, limit
from edgeframe.plans.skew import HotKeys, find_hot_keys, fits_broadcast, lookup

_HASH = "_hash"
_BLOCK = "_block"
_PASSES = "_passes"
# Each key sets one bit in every word of its block. The false positive rate is about 1%.
_WORDS = [f"_word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = 48


class KeyBloomFilter:
    """A split block Bloom filter over ``keys``, with no false negatives and few false positives.

    The block count is capped at the broadcast row limit, beyond which false positives increase.
    """

    def __init__(self, keys: DataFrame, n_keys: int):
        self._types = [field.dataType for field in keys.schema]
        n_blocks = min(
            limit(keys.sparkSession, BROADCAST_ROWS), n_keys // _KEYS_PER_BLOCK + 1
        )
        self._block = F.pmod(_HASH, F.lit(n_blocks))
        word_aggs = [
            F.bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORDS)
        ]
        # Repartition first: hashes are cheaper to shuffle than sparse, partially aggregated blocks.
        hashes = keys.select(F.xxhash64(*keys.columns).alias(_HASH)).repartition(
            self._block
        )
        self._blocks = F.broadcast(
            hashes.groupBy(self._block.alias(_BLOCK)).agg(*word_aggs)
        )

    def mark(self, df: DataFrame, key: Sequence[str], flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is false only if ``key`` is definitely absent."""
        cast_keys = [
            F.col(name).try_cast(dtype)
            for name, dtype in zip(key, self._types, strict=True)
        ]
        bit_checks = [
            F.col(word).bitwiseAND(_bit_mask(i)) != 0 for i, word in enumerate(_WORDS)
        ]
        return (
            df.withColumn(_HASH, F.xxhash64(*cast_keys))
            .join(self._blocks, self._block == F.col(_BLOCK), "left")
            .select(
                *df.columns,
                reduce(operator.and_, bit_checks).eqNullSafe(True).alias(flag_col),
            )
        )

    def passing(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose ``key`` might be in the filter."""
        return self.mark(df, key, _PASSES).filter(_PASSES).drop(_PASSES)


def lookup_with_bloom_filter(
    df: DataFrame,
    keys: DataFrame,
    n_keys: int,
    how: str = "left_semi",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Semi-join or anti-join ``df`` against ``keys``, which has at most ``n_keys`` rows.

    Rows that cannot match keep their partition and order. Both DataFrames may be read twice.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"a sparse lookup cannot be a {how} join")
    key_cols = keys.columns
    if fits_broadcast(keys, n_keys):
        return df.join(F.broadcast(keys), key_cols, how).select(df.columns)
    hot = find_hot_keys(df, *key_cols) if hot is None else hot
    flagged_df = KeyBloomFilter(keys, n_keys).mark(df, key_cols, _PASSES)
    result_df = lookup(flagged_df.filter(_PASSES), keys, key_cols, how, hot)
    if how == "left_anti":
        result_df = flagged_df.filter(~F.col(_PASSES)).unionByName(result_df)
    return result_df.select(df.columns)


def _bit_mask(word_index: int) -> Column:
    """Return the single-bit mask for one word of a block, selected by six upper bits of the hash."""
    bit_index = (
        F.shiftrightunsigned(_HASH, 58 - 6 * word_index).bitwiseAND(63).cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
