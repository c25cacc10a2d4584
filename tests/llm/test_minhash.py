"""Tests for MinHash similarity estimates and clustering by LSH banding."""

import numpy as np
import pyarrow as pa
import pytest

from poolgauge.llm.minhash import MinHash
from tests.llm import corpus
from tests.llm.corpus import make_documents, apply_random_edits, generate_text
from tests.rows import collect_multiset, frame, collect_rows

MINHASH = MinHash()


def test_jaccard_estimate_is_unbiased(spark):
    pairs = [
        (
            generate_text(seed, 300),
            apply_random_edits(generate_text(seed, 300), seed, seed),
        )
        for seed in range(150)
    ]
    pairs_df = frame(spark, "one string, other string", pairs)
    similarity = MINHASH.likeness(
        MINHASH.fingerprint("one"), MINHASH.fingerprint("other")
    )
    shingle_pairs = [tuple(map(corpus.shingles, pair)) for pair in pairs]
    errors = np.ravel(collect_rows(pairs_df, similarity)) - [
        len(a & b) / len(a | b) for a, b in shingle_pairs
    ]
    assert errors[0] == 0 and abs(errors.mean()) < 0.01 and errors.std() < 0.05


def test_fingerprint_depends_only_on_words_and_covers_full_text(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "Two  words",
        "two\nWORDS",
        long_text,
        f"{long_text} {generate_text(2, 50_000)}",
    ]
    fingerprints = [
        value
        for (value,) in collect_rows(
            make_documents(spark, texts), MINHASH.fingerprint("text")
        )
    ]
    unbatched_signatures = [
        MINHASH.signatures(pa.array([text], pa.string())).astype(">u4")
        for text in texts
    ]
    assert fingerprints == [signature.tobytes() for signature in unbatched_signatures]
    assert fingerprints[:3] == [b"\xff" * 512] * 3
    assert (
        fingerprints[-4] == fingerprints[-3]
        and len(set(fingerprints)) == len(texts) - 3
    )


def test_clusters_match_brute_force_and_preserve_other_columns(spark):
    texts = corpus.make_near_duplicate_corpus()
    expected = corpus.components(len(texts), corpus.links(texts))
    clustered_df = MINHASH.with_classes(
        corpus.with_conflicting_columns(make_documents(spark, texts))
    )
    assert sorted(collect_rows(clustered_df, "doc_id", "class_id")) == [
        *expected.items()
    ]
    assert set(collect_rows(clustered_df, "key")) == {("mine",)}


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a b"), (5, "a b"), (5, "a b"), (5, "c d"), (3, "c d"), (9, "a b")]
    clustered_df = MINHASH.with_classes(make_documents(spark, rows))
    assert collect_multiset(clustered_df, "doc_id", "class_id") == {
        (None, None): 1,
        (5, 3): 3,
        (3, 3): 1,
        (9, 3): 1,
    }


def test_empty_input_returns_no_rows(spark):
    clustered_df = MINHASH.with_classes(make_documents(spark, []))
    assert collect_rows(clustered_df, "class_id", MINHASH.fingerprint("text")) == []


def test_similarity_threshold_must_be_integer_percentage(spark):
    with pytest.raises(ValueError, match="percentage"):
        MINHASH.with_classes(make_documents(spark, []), 0.75)
