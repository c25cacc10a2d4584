"""Tests for the filters that select candidate line pairs for verification."""

import pytest

from poolgauge.llm.line_filters import is_candidate_pair

POSTING_SCHEMA = (
    "size int, parity_0 long, parity_1 long, parity_2 long, position int, token int"
)


@pytest.mark.parametrize(
    ("size", "bitmaps", "passes"),
    [
        (14, (0b11, 0b100, 0b1000), True),
        (14, (0b11, 0b1100, 0b10000), False),
        (14, (0b11, 0b11, 0b1), False),
        (2**31 - 1, (-1, -1, -1), True),
    ],
)
def test_counts_bits_across_all_bitmaps_without_overflow_errors(
    spark, size, bitmaps, passes
):
    left_df = spark.createDataFrame([(size, *bitmaps, 0, 7)], POSTING_SCHEMA).alias(
        "own"
    )
    right_df = spark.createDataFrame([(size, 0, 0, 0, 0, 7)], POSTING_SCHEMA).alias(
        "other"
    )
    assert left_df.join(right_df, is_candidate_pair(75)).count() == passes
