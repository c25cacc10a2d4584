"""Column expressions for text processing. All of them run in the JVM."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    floor,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Word delimiters other than the space character.
CONTROL_SPACES = "\t\n\x0b\x0c\r"


def text_or_empty(column: str = "text") -> Column:
    """Return `column` with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    # Splitting on a single literal character avoids the regex engine, which halves the cost.
    has_rare_whitespace = reduce(
        or_, map(text.contains, CONTROL_SPACES.replace("\n", ""))
    )
    normalized = (
        when(has_rare_whitespace, regexp_replace(text, f"[{CONTROL_SPACES}]", " "))
        .when(text.contains("\n"), replace(text, lit("\n"), lit(" ")))
        .otherwise(text)
    )
    return array_remove(split(normalized, " "), "")


def normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character except the line feed with a space."""
    rare_whitespace = CONTROL_SPACES.replace("\n", "")
    has_rare_whitespace = reduce(or_, map(text.contains, rare_whitespace))
    return when(
        has_rare_whitespace, regexp_replace(text, f"[{rare_whitespace}]", " ")
    ).otherwise(text)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression inside a lambda for every element, which would make per-word
    operations quadratic in the length of the text.
    """
    return transform(array(value), lambda x: body(x))[0]


def min_required_overlap(size: Column, percent: int) -> Column:
    """Return the minimum overlap a set of `size` needs for a Jaccard similarity of `percent`."""
    return floor((size.cast("long") * percent + 99) / 100).cast("int")


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check whether two sets sharing `overlap` elements reach a Jaccard similarity of `percent`."""
    # Doubles are exact at these sizes and avoid overflow checks in a join's inner loop.
    return (
        overlap.cast("double") * (100 + percent)
        >= (size.cast("double") + other_size) * percent
    )


def validate_percent(percent: int) -> None:
    """Require an integer percentage from 1 to 100, so that similarity comparisons are exact."""
    if not (isinstance(percent, int) and 0 < percent <= 100):
        raise ValueError(
            f"the similarity must be a whole percentage from 1 to 100, not {percent}"
        )
