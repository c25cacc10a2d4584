"""Corpus-wide removal of near-duplicate lines using an exact set-similarity join.

Each line is represented by its set of distinct lowercased words, ordered by `word_rarity`.
Candidates that pass the prefix, positional and length filters in `line_filters` are verified
against their full sets. Only built-in DataFrame functions are used.

Large clusters of similar lines are never expanded into all their pairs. Exact duplicates are
collapsed first, then semi joins find the lines that have at least one candidate. Where many of
those share a word, they are compared with the earliest lines containing it, and only the lines
still unmatched are compared with all earlier lines.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from poolgauge.llm.expressions import (
    let,
    meets_jaccard_threshold,
    validate_percent,
    normalize_whitespace,
)
from poolgauge.llm.line_filters import (
    find_candidate_postings,
    is_candidate_pair,
    with_prefixes,
)
from poolgauge.llm.steps import (
    left_join_as_struct,
    cached,
    with_join_hint,
    release,
    step,
)
from poolgauge.llm.word_rarity import WordRarity
from poolgauge.operators.skew import first_per_key, force_shuffle
from poolgauge.sources.scratch import StagedResult

# Number of hash buckets for word counts. Must be a power of two. Affects performance only.
RARITY_SLOTS = 1 << 18

# Lines sharing a word are paired directly up to this count. Affects performance only.
FREQUENT_WORD_LINES = 8

_DOCUMENT_KEY = ["doc_rank", "text_key"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_no"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def drop_repeated_lines(
    documents: DataFrame,
    percent: int = 75,
    min_words: int = 1,
    rarity_slots: int = RARITY_SLOTS,
) -> DataFrame:
    """Remove lines from `text` whose Jaccard similarity to an earlier line is at least `percent`.

    Lines are ordered by `doc_id`, then by position in the document. An earlier line counts even if
    it is itself removed. Text is split on line feeds, and lines with fewer than `min_words`
    distinct words are kept. Adds `n_lines`, the line count before removal, and `removed_lines`, the
    zero-based numbers of the removed lines in ascending order.

    All rows are preserved, and empty input yields empty output. A null text stays null and has no
    lines; a text that loses all its lines becomes empty. Null ids sort last, and rows with the same
    id are ordered by a hash of their text. Rows with the same id and text count as one document.
    There is no limit on line length.
    """
    validate_percent(percent)
    join_keys = {
        "doc_rank": coalesce(col("doc_id").cast("long"), lit(2**63 - 1)),
        "text_key": xxhash64("text"),
    }
    text = col("text")
    texts_df = documents.select(
        *(expr.alias(name) for name, expr in join_keys.items()), text
    )
    removals = _find_duplicate_lines(texts_df, percent, max(min_words, 1), rarity_slots)

    removals_df = with_join_hint(removals.rows, removals.metrics["lines"] or 0)
    joined_df, match_col = left_join_as_struct(documents, removals_df, join_keys)
    line_numbers = col(match_col)["numbers"]
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    output_columns = {
        "n_lines": coalesce(newline_count + 1, lit(0)).cast("long"),
        "removed_lines": coalesce(line_numbers, array().cast("array<int>")),
        "text": when(line_numbers.isNull(), text).otherwise(
            _remove_lines(split(text, "\n"), line_numbers)
        ),
    }
    return joined_df.withColumns(output_columns).drop(match_col)


def _find_duplicate_lines(
    texts_df: DataFrame, percent: int, min_words: int, rarity_slots: int
) -> StagedResult:
    """Return the line `numbers` to remove for each document that has duplicate lines."""
    signatures, rarity = _build_line_signatures(
        _explode_lines(texts_df), percent, min_words, rarity_slots
    )
    postings = find_candidate_postings(signatures.rows, rarity, percent)

    candidate_ids_df = with_join_hint(
        postings.rows.select("line_id").distinct(), postings.count
    )
    line_keys = step(
        signatures.rows.select("line_id", *_LINE_KEY).join(candidate_ids_df, "line_id")
    )
    line_keys_df = with_join_hint(line_keys.rows, line_keys.count)
    candidate_docs_df = texts_df.join(line_keys_df, "doc_rank", "left_semi")
    candidate_lines_df = first_per_key(
        _explode_lines(candidate_docs_df).join(line_keys_df, _LINE_KEY),
        ["line_id"],
        col("line_no"),
    )
    with cached(
        candidate_lines_df.select(
            "line_id", _distinct_word_hashes(col("line")).alias("words")
        )
    ) as word_sets_df:
        matches = _find_verified_matches(
            postings.rows, line_keys_df, word_sets_df, percent
        )

    near_duplicates_df = reduce(
        DataFrame.union, (result.rows for result in matches)
    ).join(line_keys_df, "line_id")
    duplicates_df = (
        signatures.rows.filter("is_copy")
        .select(_LINE_KEY)
        .union(near_duplicates_df.select(_LINE_KEY))
    )
    line_numbers = sort_array(collect_set("line_no")).alias("numbers")
    removals = step(
        duplicates_df.groupBy(_DOCUMENT_KEY).agg(line_numbers),
        lines=F.sum(size("numbers")),
    )
    release(signatures, postings, line_keys, *matches)
    return removals


def _explode_lines(texts_df: DataFrame) -> DataFrame:
    split_df = texts_df.select(*_DOCUMENT_KEY, split("text", "\n").alias("lines"))
    return split_df.select(
        *_DOCUMENT_KEY, posexplode_outer("lines").alias("line_no", "line")
    )


def _build_line_signatures(
    lines_df: DataFrame, percent: int, min_words: int, rarity_slots: int
) -> tuple[StagedResult, WordRarity]:
    """Compute the prefix of each line with at least `min_words` distinct words.

    Exact duplicates, detected by a 128-bit hash, are flagged `is_copy` and get no prefix.
    """
    digest_columns = (
        xxhash64(lit(name), "line").alias(name) for name in _DIGEST_COLUMNS
    )
    # Nest the hashes in a struct so the cache does not waste time trying to dictionary-encode them.
    keys = struct(*_LINE_KEY, *digest_columns).alias("keys")
    with cached(
        lines_df.select(keys, _distinct_word_hashes(col("line")).alias("hashes"))
    ) as cached_df:
        hashed_df = cached_df.select("keys.*", "hashes")
        eligible_df = hashed_df.filter(size("hashes") >= min_words)
        rarity = WordRarity.measure(eligible_df, "hashes", rarity_slots)
        # A single numeric key allows radix sort. The other half of the digest is compared later.
        current_line = struct(*_LINE_KEY, "digest_low")
        first_line = col("first")
        duplicate_groups = step(
            hashed_df.groupBy("digest_high")
            .agg(F.min(current_line).alias("first"), count("*").alias("lines"))
            .filter("lines > 1")
            .drop("lines")
        )
        is_copy = first_line["digest_low"].eqNullSafe(col("digest_low")) & (
            current_line > first_line
        )
        word_hashes = when(is_copy, array().cast("array<long>")).otherwise(
            col("hashes")
        )
        first_lines_df = with_join_hint(duplicate_groups.rows, duplicate_groups.count)
        flagged_df = eligible_df.join(first_lines_df, "digest_high", "left").select(
            *_LINE_KEY, is_copy.alias("is_copy"), word_hashes.alias("hashes")
        )
        with duplicate_groups:
            return step(with_prefixes(flagged_df, rarity, percent), plain=True), rarity


def _distinct_word_hashes(line: Column) -> Column:
    """Return 64-bit hashes of a line's distinct words, which compare much faster than strings."""
    words = split(lower(normalize_whitespace(line)), " ")
    hashes = transform(words, lambda word: xxhash64(word))
    return array_remove(array_distinct(hashes), xxhash64(lit("")))


def _find_verified_matches(
    postings_df: DataFrame,
    line_keys_df: DataFrame,
    word_sets_df: DataFrame,
    percent: int,
) -> list[StagedResult]:
    """Return the `line_id` of each line verified to match an earlier one, as one result per pass."""
    frequent_tokens = step(
        postings_df.groupBy("token").count().filter(col("count") > FREQUENT_WORD_LINES)
    )
    postings_df = (
        postings_df.join(line_keys_df, "line_id")
        .withColumn("place", struct(*_LINE_KEY))
        .drop(*_LINE_KEY)
    )
    frequent_postings_df = postings_df.join(
        with_join_hint(frequent_tokens.rows, frequent_tokens.count),
        "token",
        "left_semi",
    )
    frequent_postings = step(frequent_postings_df, plain=True)
    matches = []

    def verify_candidates(
        later_df: DataFrame, earlier_df: DataFrame, *extra_keys: str
    ) -> StagedResult:
        conditions = [is_candidate_pair(percent), col("other.place") < col("own.place")]
        conditions += [
            col(f"own.{name}") == col(f"other.{name}") for name in extra_keys
        ]
        word_sets = col("later.words"), col("earlier.words")
        return step(
            later_df.alias("own")
            .join(earlier_df.alias("other"), conditions)
            .select(
                col("own.line_id").alias("own_id"),
                col("other.line_id").alias("other_id"),
            )
            .distinct()
            .join(
                word_sets_df.alias("earlier"), col("other_id") == col("earlier.line_id")
            )
            .join(word_sets_df.alias("later"), col("own_id") == col("later.line_id"))
            .filter(
                meets_jaccard_threshold(
                    size(array_intersect(*word_sets)), *map(size, word_sets), percent
                )
            )
            .select(col("own_id").alias("line_id"))
            .distinct()
        )

    def exclude_matched(df: DataFrame) -> DataFrame:
        for result in matches:
            df = df.join(
                with_join_hint(result.rows, result.count), "line_id", "left_anti"
            )
        return df

    if frequent_postings.count:
        for extra_keys in ([], ["size", "position"]):
            earliest_df = first_per_key(
                exclude_matched(frequent_postings.rows),
                ["token", *extra_keys],
                col("place"),
            )
            matches.append(
                verify_candidates(
                    exclude_matched(frequent_postings.rows),
                    force_shuffle(earliest_df),
                    *extra_keys,
                )
            )
    release(frequent_tokens, frequent_postings)
    return [*matches, verify_candidates(exclude_matched(postings_df), postings_df)]


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: all_lines[index]), "\n"
        )

    return let(lines, join_remaining_lines)
