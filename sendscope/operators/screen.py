"""Bloom filtering to keep rows that cannot match out of a join's shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendscope.sources.workspace import materialize

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MOST_WORDS = 2**20


@dataclass(frozen=True)
class KeyScreen:
    """A Bloom filter of a table's keys, stored as indexed 64-bit ``words``.

    Its size is bounded, so it can always be broadcast. The false positive rate rises beyond a few
    million keys, but there are no false negatives.
    """

    key: str
    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyScreen":
        word_count = min(df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
        by_word = df.groupBy(_word_index(key, word_count).alias("_number"))
        words = by_word.agg(F.bit_or(_bit_mask(key)).alias("_word"))
        return cls(key, materialize(words), word_count)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches.

        The key must have the same type as in the table the filter was built from.
        """
        join_condition = _word_index(self.key, self.word_count) == F.col("_number")
        probed = df.join(F.broadcast(self.words), join_condition, "left")
        might_match = (
            F.bitwise_not(F.zeroifnull("_word")).bitwiseAND(_bit_mask(self.key)) == 0
        )
        return probed.filter(might_match).select(df.columns), probed.filter(
            ~might_match
        ).select(df.columns)


def _word_index(key: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(word_count))


def _bit_mask(key: str) -> Column:
    key_hash = F.xxhash64(F.lit("bits"), key)
    mask = F.lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return mask
