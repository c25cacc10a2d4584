"""Tests for quality counts against reference SQL and for per-group outlier thresholds.

The low-quality texts are synthetic.
"""

from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col

from poolgauge.llm import quantile_sketch, queries, steps
from poolgauge.llm.corpus import read_labels
from poolgauge.llm.quality import evaluate_quality, filter_by_quality
from tests.comparison import assert_matches_sql
from tests.llm import corpus
from tests.llm.corpus import make_documents, generate_text
from tests.rows import collect_multiset, collect_rows


def with_symbols(text: str) -> str:
    return text.replace(" ", "$ ")


def test_counts_for_edge_case_and_long_texts_match_reference_sql(spark, tmp_path):
    eight_words = generate_text(1, 8)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *("a " * count for count in (7, 8, 9, 100_000)),
        *(generate_text(seed, 200, vocabulary=2) for seed in range(20)),
        *(
            f"{generate_text(2, 9)} {generate_text(3, gap)} {generate_text(2, 9)}"
            for gap in (41, 42)
        ),
        *(generate_text(4, count) for count in (19, 20, 200_000)),
        f"{eight_words} x {eight_words.upper()}",
        "x\n \n \nx\nx \nx\r\n#*$%&|<>@\nx",
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    counts_df = queries.quality_verdicts(spark, str(tmp_path)).drop(
        "kept", "failed_rules"
    )
    assert_matches_sql(
        counts_df, corpus.read_library_sql("quality_counts"), str(tmp_path)
    )


def test_sample_counts_match_reference_sql_and_results_match_labels(
    spark, sample_corpus
):
    results_df = queries.quality_verdicts(spark, sample_corpus)
    counts_df = results_df.drop("kept", "failed_rules")
    assert_matches_sql(
        counts_df, corpus.read_library_sql("quality_counts"), sample_corpus
    )
    assert results_df.filter("base_failed AND kept").isEmpty()
    labeled_df = results_df.filter("NOT base_failed").join(
        read_labels(spark, sample_corpus), "doc_id"
    )
    assert set(collect_multiset(labeled_df, "quality", "kept")) == {
        (0, False),
        (1, True),
    }


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    plain_texts = [generate_text(seed, 40) for seed in range(300)]
    symbol_texts = list(map(with_symbols, plain_texts))
    group_dfs = [
        make_documents(
            spark,
            [*plain_texts, symbol_texts[0], plain_texts[0].upper()],
            lang="en",
            source="news",
        ),
        make_documents(spark, symbol_texts[:60], lang="sh", source=None),
        make_documents(spark, symbol_texts[:1], lang="sh", source="few"),
        make_documents(spark, symbol_texts[:1], lang=None, source="few"),
    ]
    results_df = evaluate_quality(reduce(DataFrame.union, group_dfs))
    assert collect_multiset(
        results_df, "lang", "source", array_join("failed_rules", " "), "kept"
    ) == {
        ("en", "news", "", True): 300,
        ("en", "news", "symbols", False): 1,
        ("en", "news", "capitals", False): 1,
        ("sh", None, "", True): 60,
        ("sh", "few", "", True): 1,
        (None, "few", "symbols", False): 1,
    }


def test_filter_handles_duplicate_ids_and_leaves_rows_unchanged(spark, monkeypatch):
    monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", -1)
    valid_rows = [(doc_id, generate_text(1, 30)) for doc_id in (1, 1, None)]
    invalid_rows = [(1, "short"), (None, None), (2, ""), (2, "")]
    filtered_df = filter_by_quality(
        corpus.with_conflicting_columns(
            make_documents(spark, valid_rows + invalid_rows)
        )
    )
    assert collect_multiset(filtered_df) == collect_multiset(
        corpus.with_conflicting_columns(make_documents(spark, valid_rows))
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_filter_returns_no_rows_for_empty_input_or_null_text(spark, texts):
    assert filter_by_quality(make_documents(spark, texts)).collect() == []


def test_merged_sketches_estimate_quantiles_within_one_percent(spark):
    df = spark.range(1, 10_001).selectExpr(
        "id % 7 AS part", "'all' AS whole", "id * id AS x"
    )
    sketches_df = quantile_sketch.sketch(df, ["part", "whole"], col("x"))
    probabilities = {"low": 0.01, "middle": 0.5, "top": 1.0}
    quantiles_df = quantile_sketch.quantiles(
        quantile_sketch.merge(sketches_df, ["whole"]), ["whole"], probabilities
    )
    assert np.allclose(
        collect_rows(quantiles_df, "count", *probabilities),
        [10_000, 1e4, 25e6, 1e8],
        rtol=0.0101,
    )
