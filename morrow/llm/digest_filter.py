"""Bloom filter for pruning rows before a shuffle, so that only the relevant texts are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrow.session import checkpoint

# Maximum number of 64-bit words per filter (8 MB including their indices), small enough to always broadcast.
FILTER_WORDS = 1 << 19


class DigestBloomFilter:
    """A Bloom filter that sets one bit for the 64-bit ``digest`` of each row in ``digests``.

    There are no false negatives. The false positive rate is 3% with a million digests and nearly 100% with a hundred
    million, so the filter is only an optimization and must be followed by an exact check. Input rows must not have a
    column named ``word`` or ``bits``.
    """

    def __init__(self, digests: DataFrame):
        self.marks = checkpoint(
            digests.groupBy(_word_index().alias("word")).agg(
                F.bit_or(_bit_mask()).alias("bits")
            )
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` may be in the filter, without a shuffle."""
        return self._join(rows, "semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is definitely not in the filter."""
        return self._join(rows, "anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        is_bit_set = (_word_index() == F.col("word")) & (
            _bit_mask().bitwiseAND(F.col("bits")) != 0
        )
        return rows.join(F.broadcast(self.marks), is_bit_set, how)


def _word_index() -> Column:
    return F.pmod(F.shiftright("digest", 6), F.lit(FILTER_WORDS))


def _bit_mask() -> Column:
    return F.expr("shiftleft(1L, int(digest & 63))")
