"""Quality rules whose thresholds adapt to each language and source.

Long words are normal in German and symbols are normal in code, so no fixed cutoff suits a whole
corpus. Instead, each metric is sketched per language and source, and a document is rejected if it
lies far outside its group's interquartile range (IQR). These bounds (Tukey fences) do not reject a
fixed fraction: a group without outliers loses no rows. Only DataFrame functions are used, and texts
are measured without being shuffled. A skewed source is reduced to sketch buckets before any shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from poolgauge.llm import quantile_sketch
from poolgauge.llm.expressions import text_or_empty
from poolgauge.llm.steps import left_join_as_struct, with_join_hint, step
from poolgauge.llm.text_statistics import text_statistics
from poolgauge.sources.scratch import StagedResult

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Outlier bounds lie this many IQRs below the first quartile and above the third.
IQR_MULTIPLIER = 6.0

# Smaller groups fall back to the sketch of their language, then to that of the corpus.
MIN_GROUP_DOCUMENTS = 50

_GROUP_COLUMNS = ["lang", "source"]


@dataclass(frozen=True)
class Rule:
    """A quality metric, defined as the ratio of two `text_statistics` counts.

    In a uniform group the IQR is zero, so the slightest deviation would be an outlier.
    `least_spread` sets a minimum IQR to prevent this.
    """

    name: str
    count: str
    per: str
    least_spread: float
    rejects_low: bool = False
    rejects_high: bool = True

    @property
    def value(self) -> Column:
        """The metric value for a row of statistics; null for a text without words."""
        return try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", least_spread=0.35, rejects_low=True),
    Rule("symbols", "n_symbols", "n_words", least_spread=0.02),
    Rule("capitals", "n_capitals", "word_chars", least_spread=0.04),
    Rule(
        "letters", "n_letters", "word_chars", 0.07, rejects_low=True, rejects_high=False
    ),
    Rule("doubled_words", "n_doubled_words", "n_words", least_spread=0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.07),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `source`, `text_statistics` and quality check results.

    `base_failed` flags texts with fewer than 20 words or over 30% of their words in repeats; these
    are excluded when fitting the bounds. `failed_rules` lists the rules whose bounds a text
    violates, and `kept` is true if the text passes both checks.

    A null text is treated as empty and fails the base rule. A null language or source forms its own
    group. Duplicate rows are each counted and get the same result, bounds are inclusive, and texts
    are never truncated. Empty input gives an empty result.
    """
    return _apply_rules(
        _compute_statistics(documents).rows, rules, iqr_multiplier, min_group_size
    ).drop("content_key")


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the rows of `documents` that pass `evaluate_quality`, unchanged."""
    join_keys = {"doc_id": col("doc_id"), "content_key": _content_key()}
    with _compute_statistics(documents) as statistics:
        results = _apply_rules(statistics, rules, iqr_multiplier, min_group_size)
        rejected = step(results.filter("NOT kept").select(*join_keys).distinct())
    joined, match_col = left_join_as_struct(
        documents, with_join_hint(rejected.rows, rejected.count), join_keys
    )
    return joined.filter(isnull(match_col)).drop(match_col)


def build_metric_sketches(
    statistics: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `rule` from rows that pass the base rule."""
    structs = (
        struct(lit(rule.name).alias("rule"), rule.value.alias("value"))
        for rule in rules
    )
    metrics = statistics.filter("NOT base_failed").select(
        *_GROUP_COLUMNS, inline(array(*structs))
    )
    return quantile_sketch.sketch(metrics, [*_GROUP_COLUMNS, "rule"], col("value"))


def fit_outlier_bounds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute a `fences` struct per `lang` and `source`, with each rule's `low` and `high` bound.

    `sketches` may be a union of sketches from several corpora.
    """
    scoped = sketches.withColumn("scope", explode(lit(["group", "language", "corpus"])))
    scoped = scoped.withColumns(
        {
            "lang": when(col("scope") != "corpus", col("lang")),
            "source": when(col("scope") == "group", col("source")),
        }
    )
    keys = ["scope", *_GROUP_COLUMNS, "rule"]
    merged = quantile_sketch.merge(scoped, keys)
    quartiles = quantile_sketch.quantiles(merged, keys, {"first": 0.25, "third": 0.75})

    def rule_bounds(rule: Rule) -> Column:
        q1, q3 = (
            F.max(when(col("rule") == rule.name, col(name)))
            for name in ("first", "third")
        )
        margin = greatest(q3 - q1, lit(rule.least_spread)) * iqr_multiplier
        low = q1 - margin if rule.rejects_low else lit(float("-inf"))
        high = q3 + margin if rule.rejects_high else lit(float("inf"))
        return struct(low.alias("low"), high.alias("high")).alias(rule.name)

    has_enough_data = (F.max("count") >= min_group_size) | (col("scope") == "corpus")
    scope_bounds = when(has_enough_data, struct(*map(rule_bounds, rules))).alias("own")
    scopes = step(quartiles.groupBy("scope", *_GROUP_COLUMNS).agg(scope_bounds)).rows
    corpus_bounds = scopes.filter("scope = 'corpus'").select("own").scalar()
    language_bounds = scopes.filter("scope = 'language'").select("lang", "own")
    groups, language_col = left_join_as_struct(
        scopes.filter("scope = 'group'"), language_bounds, {"lang": col("lang")}
    )
    bounds = coalesce("own", col(language_col)["own"], corpus_bounds)
    return groups.select(*_GROUP_COLUMNS, bounds.alias("fences"))


def _compute_statistics(documents: DataFrame) -> StagedResult:
    counts = inline(array(text_statistics(text_or_empty())))
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    keyed_df = documents.select(
        "doc_id", *_GROUP_COLUMNS, _content_key().alias("content_key"), "text"
    )
    return step(
        keyed_df.select("*", counts).drop("text").withColumn("base_failed", base_failed)
    )


def _apply_rules(
    statistics: DataFrame,
    rules: Sequence[Rule],
    iqr_multiplier: float,
    min_group_size: int,
) -> DataFrame:
    bounds = step(
        fit_outlier_bounds(
            build_metric_sketches(statistics, rules),
            rules,
            iqr_multiplier,
            min_group_size,
        )
    )
    lookup = with_join_hint(bounds.rows, bounds.count * len(rules))
    joined, group_col = left_join_as_struct(
        statistics, lookup, {name: col(name) for name in _GROUP_COLUMNS}
    )

    def name_if_failed(rule: Rule) -> Column:
        rule_bounds = col(group_col)["fences"][rule.name]
        return when(
            ~rule.value.between(rule_bounds["low"], rule_bounds["high"]), rule.name
        )

    return (
        joined.withColumn(
            "failed_rules", array_compact(array(*map(name_if_failed, rules)))
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop(group_col)
    )


def _content_key() -> Column:
    """Hash row content to distinguish rows with the same id.

    `xxhash64` skips nulls, so a null flag for each group column is hashed as well.
    """
    return xxhash64(*_GROUP_COLUMNS, *map(isnull, _GROUP_COLUMNS), "text")
