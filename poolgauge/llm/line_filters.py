"""Candidate filters for the line similarity join. None of them produces false negatives.

The filters follow PPJoin (Xiao, Wang, Lin and Yu, 2008). With each word set sorted by ascending
frequency, two similar lines share a prefix word, have similar lengths, and have enough words left
after the shared one. In the shorter line that word falls in the index prefix (the head of the
prefix), so two prefix tails, which hold the more frequent words, are never compared. A bitmap
filter then gives an upper bound on the overlap (Sandes, Teodoro and Melo, 2020).

A posting is one word of a line's prefix, together with the line attributes that the filters need.
"""

from functools import reduce
from itertools import pairwise
from operator import add, and_, eq, sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_remove,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    when,
)

from poolgauge.llm.expressions import min_required_overlap, meets_jaccard_threshold
from poolgauge.llm.steps import with_join_hint, step
from poolgauge.llm.word_rarity import WordRarity
from poolgauge.sources.scratch import StagedResult

# Words that occur in this many lines are hot keys: their postings are never sent to a single task.
HOT_WORD_LINES = 1 << 19

_PARITY_COLUMNS = ["parity_0", "parity_1", "parity_2"]
_POSTING_COLUMNS = ["size", "line_id", *_PARITY_COLUMNS, "position", "token"]


def with_prefixes(lines: DataFrame, rarity: WordRarity, percent: int) -> DataFrame:
    """Replace each line's `hashes` with their `size`, parity bitmaps and `prefix`.

    Also adds a `line_id`, which is stable only once the result has been written. The few prefixes
    with a hot word are copied to `hot_prefix`, so they can be read without scanning the others.
    """
    # Separators are sorted together with the tokens to delimit the tokens of each bitmap.
    separators = rarity.separators(len(_PARITY_COLUMNS))
    ordered = col("ordered")
    tokens = rarity.tokens(col("hashes"), col("levels"))
    rarest_first = sort_array(concat(tokens, lit(separators)))
    separator_positions = [
        array_position(ordered, separator).cast("int") for separator in separators
    ]
    bounds = pairwise([lit(1), *separator_positions, F.size(ordered) + 1])
    bitmap_tokens = [F.slice(ordered, start, end - start) for start, end in bounds]

    size, prefix = col("size"), col("prefix")
    prefix_size = size - min_required_overlap(size, percent) + 1
    rarest = reduce(
        array_remove, separators, F.slice(ordered, 1, prefix_size + len(separators))
    )
    derived_columns = {
        "line_id": monotonically_increasing_id(),
        "prefix": F.slice(rarest, 1, prefix_size),
        **dict(zip(_PARITY_COLUMNS, bitmap_tokens)),
    }
    # Reference `hashes` and `levels` once so Spark inlines them; otherwise each row copies `levels`.
    other_columns = [name for name in lines.columns if name != "hashes"]
    return (
        lines.withColumn("levels", rarity.levels(lines.sparkSession))
        .select(*other_columns, rarest_first.alias("ordered"))
        .withColumn("size", F.size(ordered) - len(separators))
        .withColumns(derived_columns)
        .withColumns({name: _parity_bitmap(col(name)) for name in _PARITY_COLUMNS})
        .withColumn("hot_prefix", when(_is_hot(array_max(prefix), rarity), prefix))
        .drop("ordered")
    )


def find_candidate_postings(
    lines: DataFrame, rarity: WordRarity, percent: int
) -> StagedResult:
    """Return the postings that pass the filters against another line, plus all hot-word postings.

    Semi joins stop at the first match, so a cluster of similar lines is not expanded into pairs.
    """
    is_hot = _is_hot(col("token"), rarity)
    hot_postings = _explode_postings(lines, "hot_prefix").filter(is_hot)
    rare_postings = _explode_postings(lines, "prefix").filter(~is_hot)
    in_head = _in_index_prefix(percent)
    join_condition = is_candidate_pair(percent) & (
        col("own.line_id") != col("other.line_id")
    )

    def semi_join(postings: DataFrame, other_postings: DataFrame) -> DataFrame:
        return postings.alias("own").join(
            other_postings.alias("other"), join_condition, "left_semi"
        )

    # Both join sides reuse one shuffle. Spark would push the head filter and the join below it and
    # shuffle twice, but a predicate on the partition id acts as a pushdown barrier.
    by_token = rare_postings.repartition("token").filter(spark_partition_id() >= 0)
    matched_to_head = semi_join(by_token, by_token.filter(in_head))
    matched = step(matched_to_head, plain=True, tails=count_if(~in_head))
    with matched:
        matched_tails = with_join_hint(
            matched.rows.filter(~in_head), matched.metrics["tails"] or 0
        )
        matched_to_tail = semi_join(rare_postings.filter(in_head), matched_tails)
        return step(matched.rows.union(matched_to_tail).union(hot_postings), plain=True)


def is_candidate_pair(percent: int) -> Column:
    """Build the prefix, bitmap, positional and length filters for postings `own` and `other`."""

    def column_pair(name: str) -> tuple[Column, Column]:
        return col(f"own.{name}"), col(f"other.{name}")

    def within_hamming_bound(*bitmaps: Column) -> Column:
        distance = reduce(add, (bit_count(bits).cast("double") for bits in bitmaps))
        return distance * (100 + percent) <= add(*sizes) * (100 - percent)

    # Doubles are exact at these sizes and avoid the overflow check on every integer addition.
    sizes = [size.cast("double") for size in column_pair("size")]
    diffs = [own.bitwiseXOR(other) for own, other in map(column_pair, _PARITY_COLUMNS)]
    # ORing the bitmaps cannot increase the bit count, and that single count rejects most pairs.
    bitmap_filter = within_hamming_bound(
        reduce(Column.bitwiseOR, diffs)
    ) & within_hamming_bound(*diffs)
    overlap_bounds = [least(*map(sub, sizes, column_pair("position"))), least(*sizes)]
    overlap_filters = (
        meets_jaccard_threshold(bound, *sizes, percent) for bound in overlap_bounds
    )
    return reduce(and_, overlap_filters, eq(*column_pair("token")) & bitmap_filter)


def _explode_postings(lines: DataFrame, prefix: str) -> DataFrame:
    # No field is ever null. Marking them non-nullable saves Spark a null check per field and pair.
    non_nullable = (coalesce(name, lit(0)).alias(name) for name in _POSTING_COLUMNS)
    return lines.select("*", posexplode(prefix).alias("position", "token")).select(
        *non_nullable
    )


def _is_hot(token: Column, rarity: WordRarity) -> Column:
    return token >= rarity.first_token(HOT_WORD_LINES)


def _in_index_prefix(percent: int) -> Column:
    """Check whether this posting can be the first word shared with a similar line at least as long."""
    position = col("position").cast("double")
    size = col("size").cast("double")
    return position * (100 + percent) <= size * (100 - percent)


def _parity_bitmap(tokens: Column) -> Column:
    """Build a bitmap in which each token toggles the bit indexed by its low six bits."""
    one = lit(1).cast("long")
    zero = lit(0).cast("long")
    return aggregate(
        tokens,
        zero,
        lambda bits, token: bits.bitwiseXOR(call_function("shiftleft", one, token)),
    )
