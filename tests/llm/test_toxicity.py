"""Tests for the toxicity classifier: FTRL updates, feature hashing, and held-out accuracy.

The toxic phrases in these texts are synthetic.
"""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from poolgauge.llm import queries, toxicity
from poolgauge.llm.corpus import read_documents, read_labels
from poolgauge.llm.ftrl import Ftrl
from tests.llm import corpus
from tests.llm.corpus import make_documents, generate_text
from tests.rows import collect_multiset, frame, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def test_two_ftrl_updates_match_hand_computed_weights():
    optimizer = Ftrl(alpha=1, beta=1, l1=0.2, l2=0, passes=1)
    weights = optimizer.fit([np.array([0])] * 2, np.ones(2), features=2)
    first_weight = (0.5 - 0.2) / (1 + 0.5)
    gradient = 1 / (1 + math.exp(-first_weight)) - 1
    gradient_norm = math.hypot(0.5, gradient)
    linear_term = -0.5 + gradient - (gradient_norm - 0.5) * first_weight
    assert weights.tolist() == [
        pytest.approx((-linear_term - 0.2) / (1 + gradient_norm)),
        0,
    ]


def test_features_do_not_cross_document_boundaries():
    batched = toxicity.hashed_features(pa.array(corpus.EDGE_CASE_TEXTS))
    for text, features in zip(corpus.EDGE_CASE_TEXTS, batched, strict=True):
        unbatched = toxicity.hashed_features(pa.array([text], pa.string()))
        assert features.tolist() == unbatched.values.tolist()


def test_sparse_model_learns_word_order_from_multiple_shards(spark, monkeypatch):
    def make_text(seed: int, toxic: int) -> str:
        first, second = ("you", "zorp") if toxic else ("zorp", "you")
        return f"{generate_text(seed, 30)} {first} {generate_text(-seed, 1)} {second.upper()}!! {generate_text(seed, 9)}"

    monkeypatch.setattr(toxicity, "SHARD_EXAMPLES", 100)
    texts = [None, *(make_text(n, n % 2) for n in range(1, 300))]
    docs_df = corpus.with_conflicting_columns(make_documents(spark, texts))
    edge_case_labels = [(None, 1), (2, None), (2, 7), (2, 0), (999, 1)]
    labels_df = frame(
        spark, LABEL_SCHEMA, [(n, n % 2) for n in range(300)] + edge_case_labels
    )
    model = toxicity.train_toxicity(docs_df, labels_df)
    retrained_model = toxicity.train_toxicity(docs_df.repartition(5), labels_df)
    assert (
        len(model.slots) < 2000
        and model.weights.tolist() == retrained_model.weights.tolist()
    )

    long_text = "filler " * 300_000
    unseen_texts = [
        make_text(500, 0),
        make_text(501, 1),
        long_text,
        long_text + make_text(502, 1),
        None,
        "",
        " !",
    ]
    restored_model = toxicity.ToxicityModel.from_rows(model.to_rows(spark))
    scores = [
        score
        for (score,) in collect_rows(
            make_documents(spark, unseen_texts), restored_model.score("text")
        )
    ]
    assert [round(score) for score in scores[:4]] == [0, 1, round(scores[4]), 1]
    assert scores[4] == scores[5] == scores[6]


def test_empty_training_set_yields_scores_of_one_half(spark):
    model = toxicity.train_toxicity(
        make_documents(spark, []), frame(spark, LABEL_SCHEMA, [])
    )
    assert (
        collect_rows(make_documents(spark, [None, "a b c"]), model.score("text"))
        == [(0.5,)] * 2
    )
    assert collect_rows(make_documents(spark, []), model.score("text")) == []


def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, labelled_corpus
):
    scores_df = queries.toxicity_scores(spark, labelled_corpus).filter("held_out")
    confusion_matrix = collect_multiset(
        scores_df.join(read_labels(spark, labelled_corpus), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.75
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_corpus, tmp_path):
    scores = sorted(collect_rows(queries.toxicity_scores(spark, sample_corpus)))
    held_out_ids = [
        doc_id for doc_id, *_ in scores if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert [doc_id for doc_id, is_held_out, *_ in scores if is_held_out] == held_out_ids

    flipped_label = when(col("doc_id").isin(held_out_ids), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df = read_labels(spark, sample_corpus).withColumn("toxic", flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_documents(spark, sample_corpus).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(collect_rows(queries.toxicity_scores(spark, str(tmp_path)))) == scores
