"""Tests for ordering words by frequency, rarest first."""

import pytest
from pyspark.sql.functions import array, lit

from poolgauge.llm.word_rarity import WordRarity

# Hashes that map to four different slots and include the highest and lowest leading bits.
ONCE = -1
TWICE = 2
OFTEN = -(2**63) + 1
ALWAYS = 2**62


def test_tokens_increase_with_frequency_and_separators_fall_between_them(spark):
    hash_lists = [
        [ONCE, TWICE, ALWAYS],
        [TWICE, ALWAYS],
        [],
        None,
        *[[OFTEN, ALWAYS]] * 8,
    ]
    df = spark.createDataFrame(
        [(hashes,) for hashes in hash_lists], "hashes array<long>"
    )
    rarity = WordRarity.measure(df, "hashes", slots=4)
    assert rarity.counts == [10, 8, 2, 1]

    word_hashes = lit([ONCE, TWICE, OFTEN, ALWAYS])
    once, twice, often, always = (
        spark.range(1).select(rarity.tokens(word_hashes)).first()[0]
    )
    [separator] = rarity.separators(parts=2)
    assert once < twice < rarity.first_token(8) <= often < separator < always


@pytest.mark.parametrize("slots", [0, 12])
def test_slots_must_be_a_power_of_two(spark, slots):
    with pytest.raises(ValueError, match="power of two"):
        WordRarity.measure(
            spark.range(0).select(array("id").alias("hashes")), "hashes", slots
        )


@pytest.mark.parametrize("slots", [1, 2, 64])
def test_every_occurrence_is_counted_in_its_hash_slot(spark, slots):
    hashes = [n**3 for n in range(-70, 50)]
    df = spark.createDataFrame([(hashes,)], "hashes array<long>")
    expected = [
        sum(word_hash % slots == slot for word_hash in hashes) for slot in range(slots)
    ]
    assert WordRarity.measure(df, "hashes", slots).counts == expected
