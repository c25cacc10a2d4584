"""Counts that describe the quality of a text. Each is computed within its row, in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from poolgauge.llm.expressions import let, words

REPEAT_WINDOW_WORDS = 8

# The characters that count as symbols, as capitals and as letters.
_SYMBOL_PATTERN = "[#*$%&|<>]+"
_UPPERCASE_PATTERN = r"\p{Lu}+"
_LETTER_PATTERN = r"[\p{L}\p{M}]+"


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole of a text that is not null.

    `n_words`; `word_chars`, the code points in words; `n_symbols`, `n_capitals` and `n_letters`;
    `n_lines` with a word, and `n_dup_lines` among them that equal an earlier line;
    `n_doubled_words` that equal the word before; and `n_repeat_words`, the words inside any run of
    eight that occurs more than once.
    """

    def characters(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    def counts(parts: Column) -> Column:
        found, lines = parts["words"], parts["lines"]
        values = {
            "n_words": size(found),
            "word_chars": length(array_join(found, "")),
            "n_symbols": characters(_SYMBOL_PATTERN),
            "n_capitals": characters(_UPPERCASE_PATTERN),
            "n_letters": characters(_LETTER_PATTERN),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_doubled_words": size(
                F.filter(found, lambda w, i: w == get(found, i - 1))
            ),
            "n_repeat_words": let(_sliding_windows(found), _count_words_in_repeats),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(struct(words(text).alias("words"), lines.alias("lines")), counts)


def _sliding_windows(found: Column) -> Column:
    def window(_: Column, start: Column) -> Column:
        return array_join(F.slice(found, start + 1, REPEAT_WINDOW_WORDS), " ")

    count = greatest(size(found) - REPEAT_WINDOW_WORDS + 1, lit(0))
    return transform(F.slice(found, 1, count), window)


def _count_words_in_repeats(windows: Column) -> Column:
    """Sorting makes equal windows neighbours, so a text of n words takes n log n steps."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before, after = (get(ordered, place + side)["words"] for side in (-1, 1))
            return (window["words"] == before) | (window["words"] == after)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def fresh_words(start: Column, place: Column) -> Column:
            return least(lit(REPEAT_WINDOW_WORDS), start - get(starts, place - 1))

        return aggregate(transform(starts, fresh_words), lit(0), lambda a, b: a + b)

    placed = transform(windows, lambda w, i: struct(w.alias("words"), i.alias("start")))
    all_differ = size(array_distinct(windows)) == size(windows)
    return when(all_differ, 0).otherwise(
        let(let(sort_array(placed), repeated_starts), covered)
    )
