"""A Bloom filter implemented with built-in functions, used to drop non-matching rows before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.runtime import written

WORDS_SETTING = "spark.roadmart.sieve.words"
DEFAULT_WORDS = 1 << 20
BITS_PER_KEY = 3


@cache
def _word_and_mask(words: int, *keys: str) -> tuple[Column, Column]:
    """Return a key's word index and its bit mask within that word."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        shift = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, shift))
    return F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(words)), mask


@dataclass(frozen=True)
class BloomFilter:
    """A shuffle-free membership test with no false negatives. Key types must match on both sides.

    The filter is broadcast as at most `words` rows of two longs, regardless of the number of keys. It saturates
    beyond roughly ten keys per word. More false positives then reach the exact check downstream, which costs
    time but does not affect results.
    """

    bits: DataFrame
    words: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], words: int | None = None
    ) -> BloomFilter:
        """The sieve that passes the `keys` of `members`. Its size is `spark.roadmart.sieve.words` unless given."""
        words = words or int(
            df.sparkSession.conf.get(WORDS_SETTING, str(DEFAULT_WORDS))
        )
        word_index, mask = _word_and_mask(words, *keys)
        return cls(
            df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits")),
            words,
        )

    def stored(self) -> BloomFilter:
        """Return a materialized copy of the filter for reuse across actions."""
        return replace(self, bits=written(self.bits))

    def flagging(self, df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` that is true where the row's key may be in the set."""
        word_index, mask = _word_and_mask(self.words, *keys)
        joined_df = df.join(
            F.broadcast(self.bits), word_index == F.col("_word"), "left"
        )
        might_contain = F.coalesce(F.col("_bits"), F.lit(0)).bitwiseAND(mask) == mask
        return joined_df.withColumn(flag_col, might_contain).drop("_word", "_bits")

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        flagged_df = self.flagging(df, keys, "_passes")
        might_contain = F.col("_passes")
        return flagged_df.filter(might_contain).drop("_passes"), flagged_df.filter(
            ~might_contain
        ).drop("_passes")

    def passing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self.split(df, keys)[0]
