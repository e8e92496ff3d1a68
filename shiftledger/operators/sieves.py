"""Bloom filtering to exclude irrelevant rows before a join or window shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.sources.workspace import stage_as_parquet

WORDS = 1 << 18


class BloomFilter:
    """A Bloom filter over `columns` of `df`. Null is treated as a regular value.

    It is stored as a table of at most `WORDS` 64-bit words, so it can always be broadcast. There
    are no false negatives, but the false positive rate grows as it fills, so an exact check must
    follow. Rows with equal keys always get the same result.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]) -> None:
        keys = (
            F.col(field.name).try_cast(field.dataType)
            for field in df[[*columns]].schema
        )
        key_hash = F.xxhash64(*keys)
        one = F.lit(1).cast("long")
        positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        )
        bit_masks = (
            F.call_function("shiftleft", one, position) for position in positions
        )
        self._bits = reduce(Column.bitwiseOR, bit_masks)
        self._word = F.pmod(key_hash, F.lit(WORDS))
        words = df.groupBy(self._word.alias("_word"))
        self._words = F.broadcast(
            stage_as_parquet(words.agg(F.bit_or(self._bits).alias("_bits")))
        )

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sifted(rows, caught=True)

    def missed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of `caught`)."""
        return self._sifted(rows, caught=False)

    def _sifted(self, rows: DataFrame, caught: bool) -> DataFrame:
        might_contain = F.zeroifnull("_bits").bitwiseAND(self._bits) == self._bits
        probed = rows.join(self._words, self._word == F.col("_word"), "left")
        return probed.filter(might_contain if caught else ~might_contain).drop(
            "_word", "_bits"
        )
