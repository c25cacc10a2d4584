"""Tests for source mixing: budget allocation, sampling rates, and rounding to meet targets."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from poolgauge.llm import mixing, queries
from poolgauge.llm.corpus import read_documents
from tests.llm import corpus
from tests.llm.corpus import make_documents, generate_text
from tests.rows import collect_multiset, collect_rows


def test_allocate_budget_redistributes_excess_over_limits():
    weights = np.array([5.0, 2, 1, 1, 0])
    limits = np.array([10, 40, 99, 99, 99])
    assert mixing.allocate_budget(100, weights, limits).tolist() == [10, 40, 25, 25, 0]
    assert mixing.allocate_budget(999, weights, limits).tolist() == [10, 40, 99, 99, 0]


def test_rates_are_exponentially_tilted_and_copies_meet_targets_for_any_partitioning(
    spark, sample_corpus
):
    mix_pdf = queries.source_mix(spark, sample_corpus).toPandas()
    by_source = mix_pdf.groupby("source")
    assert by_source["target"].first().sum() == pytest.approx(
        1.5 * mix_pdf["size"].sum()
    )
    assert (abs(mix_pdf["copies"] - mix_pdf["rate"]) < 1).all() and mix_pdf[
        "copies"
    ].max() == 2
    for _, group in by_source:
        target = group["target"].iloc[0]
        unclipped = group[group["rate"].between(0, 2, "neither")]
        assert (group["source_size"] == group["size"].sum()).all()
        assert (group["rate"] * group["size"]).sum() == pytest.approx(target, rel=2e-4)
        assert (
            unclipped.empty
            or np.ptp(np.log(unclipped["rate"]) / unclipped["size"]) < 1e-12
        )
        assert abs(group["taken"].sum() - target) <= min(
            group["size"].max() / 2, 0.03 * target
        )

    repartitioned_df = queries.standard_mix(
        read_documents(spark, sample_corpus).repartition(7)
    )
    assert dict(collect_rows(repartitioned_df, "doc_id", "taken")) == dict(
        zip(mix_pdf["doc_id"], mix_pdf["taken"])
    )


def test_handles_edge_case_rows_and_sources(spark):
    equal_length_texts = [generate_text(seed, 10) for seed in range(100)]
    docs_df = (
        make_documents(spark, [*equal_length_texts, None, " "], source="b")
        .union(make_documents(spark, [(None, text) for text in equal_length_texts]))
        .union(make_documents(spark, [(1, "twice")] * 2, source="B"))
        .union(make_documents(spark, [None], source=""))
        .union(make_documents(spark, [generate_text(0, 200_000)], source="unweighted"))
    )
    weights = {"b": 3, None: 1, "B": 50, "": 1}
    mixed_df = mixing.mix_sources(
        corpus.with_conflicting_columns(docs_df), weights, 2002 / 202_002
    )
    totals_df = mixed_df.groupBy("source", F.round("target", 6), "draw").agg(
        F.sum("taken")
    )
    expected = {"b": 1500, None: 500, "B": 4, "": 0, "unweighted": 0}
    targets = expected | {"b": 1498.5, None: 499.5}
    assert collect_multiset(totals_df) == {
        (name, targets[name], "mine", expected[name]): 1 for name in expected
    }
    assert collect_multiset(mixing.explode_copies(mixed_df), "source") == {
        ("b",): 150,
        (None,): 50,
        ("B",): 4,
    }


@pytest.mark.parametrize("budget", [0.0001, 1.999])
def test_newton_solver_converges_with_skewed_document_sizes(spark, budget):
    texts = [
        generate_text(0, 100_000),
        *(generate_text(seed, seed) for seed in range(1, 40)),
    ]
    mixed_df = mixing.mix_sources(
        make_documents(spark, texts, source="a"), {"a": 1}, budget
    )
    expected_size, target = mixed_df.agg(
        F.sum(expr("rate * size")), F.max("target")
    ).first()
    assert expected_size == pytest.approx(target, rel=2e-4, abs=0.01)


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.explode_copies(queries.standard_mix(make_documents(spark, []))).collect()
        == []
    )


def test_rejects_negative_weights_and_too_many_sources(spark, monkeypatch):
    docs_df = make_documents(spark, ["a"], source="a")
    with pytest.raises(ValueError, match="negative"):
        mixing.mix_sources(docs_df, {"a": -1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 0)
    with pytest.raises(ValueError, match="at most"):
        mixing.mix_sources(docs_df, {"a": 1})
