"""A global ordering of a corpus's words, rarest first, that any task can apply without a join.

Words are counted in a fixed number of hash slots. A word's token is an integer that packs its
slot's frequency level above some bits of its hash, so sorting tokens sorts words by rarity.
"""

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    transform,
)
from pyspark.sql.types import ArrayType, IntegerType

# Token layout: a signed 7-bit frequency level, one bit reserved for separators, then the hash bits.
_LEVELS = range(-64, 64)
_LEVELS_PER_DOUBLING = 4
_LEVEL_SHIFT = 25
_HASH_BITS = 24

# Aggregate slots in groups of four, which makes each task's hash map much smaller and faster.
_GROUP_BITS = 2


@dataclass(frozen=True)
class WordRarity:
    """Word occurrence counts per hash slot."""

    counts: list[int]

    @classmethod
    def measure(cls, df: DataFrame, hashes_col: str, slots: int) -> "WordRarity":
        """Count the 64-bit word hashes in `hashes_col`. At most `slots` counts are collected."""
        if slots < 1 or slots & (slots - 1):
            raise ValueError(f"the number of slots must be a power of two, not {slots}")
        slot = col("word").bitwiseAND(slots - 1)
        group_offsets = range(1 << _GROUP_BITS)
        occurrences = df.select(explode(hashes_col).alias("word")).select(
            shiftright(slot, _GROUP_BITS).alias("group"),
            call_function(
                "shiftleft", lit(1), slot.bitwiseAND(group_offsets[-1])
            ).alias("member"),
        )
        indicators = (
            shiftright("member", offset).bitwiseAND(1).cast("double")
            for offset in group_offsets
        )
        groups, *totals = (
            occurrences.groupBy("group").agg(*map(F.sum, indicators)).toArrow().columns
        )
        counts = np.zeros(
            (-(-slots // len(group_offsets)), len(group_offsets)), np.int64
        )
        counts[groups.to_numpy()] = np.column_stack(totals)
        return cls(counts.ravel()[:slots].tolist())

    def levels(self, spark: SparkSession) -> Column:
        """Return each slot's level, shifted to its bit position in a token, as a scalar subquery.

        Spark prints literals in every query plan description, which exhausts the heap when there
        are many slots. A subquery result reaches the tasks without being printed.
        """
        levels = pa.array(
            [list(map(self.first_token, self.counts))], pa.list_(pa.int64())
        )
        return spark.createDataFrame(pa.table({"levels": levels})).scalar()

    def tokens(self, hashes: Column, levels: Column | None = None) -> Column:
        """Map each of the word `hashes` to its token. Different words may collide.

        Unless there are few slots, select `self.levels` as a column first and pass that column,
        because a subquery cannot be used inside a lambda.
        """
        if levels is None:
            levels = lit(list(map(self.first_token, self.counts)))

        def to_token(word_hash: Column) -> Column:
            level = levels[word_hash.bitwiseAND(len(self.counts) - 1)]
            hash_bits = shiftrightunsigned(word_hash, 64 - _HASH_BITS)
            # Spark only uses its primitive array sort when the elements are non-nullable.
            return coalesce(level.bitwiseOR(hash_bits), lit(0))

        return transform(hashes, to_token).cast(
            ArrayType(IntegerType(), containsNull=False)
        )

    def first_token(self, count: int) -> int:
        """Return a threshold token: words with a smaller token occur fewer than `count` times."""
        return _frequency_level(count) << _LEVEL_SHIFT

    def separators(self, parts: int) -> list[int]:
        """Return ascending non-token boundaries for `parts` ranges of similar total frequency."""
        counts_by_level = Counter()
        for count, num_slots in Counter(self.counts).items():
            counts_by_level[_frequency_level(count)] += count * num_slots
        cumulative = list(accumulate(counts_by_level[level] for level in _LEVELS))
        end_indices = (
            bisect_left(cumulative, cumulative[-1] * part / parts)
            for part in range(1, parts)
        )
        return [((_LEVELS[index] + 1) << _LEVEL_SHIFT) - 1 for index in end_indices]


def _frequency_level(count: int) -> int:
    return _LEVELS[min(int(log2(count or 1) * _LEVELS_PER_DOUBLING), len(_LEVELS) - 1)]
