"""Tests for the shingle-based Jaccard similarity join against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poolgauge.llm import components, jaccard_join, queries, steps, tiles
from poolgauge.llm.arrays import Ragged
from poolgauge.llm.private_shingles import count_exclusive_shingles
from poolgauge.llm.shingle_sets import ShingleSets, build_prefix_postings
from poolgauge.llm.shingles import shingle_sets
from tests.comparison import assert_matches_sql
from tests.llm import corpus
from tests.llm.corpus import make_documents, apply_random_edits, generate_text
from tests.rows import collect_multiset, frame, collect_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAé\0 \n\x0b", max_size=60), min_size=2, max_size=2)
)
def test_hashing_preserves_shingle_set_and_intersection_sizes(texts):
    [hashed_sets] = shingle_sets(pa.array(texts, pa.string()), 2)
    left, right = (corpus.shingles(text, 2) for text in texts)
    assert hashed_sets.lengths.tolist() == [len(left), len(right)]
    assert len(np.intersect1d(*hashed_sets)) == len(left & right)


@settings(deadline=None, database=None)
@given(*[st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1)] * 3)
def test_bitmap_distance_is_lower_bound_on_symmetric_difference(shared, left, right):
    left, right = shared | left, shared | right
    left_bitmap, right_bitmap = tiles.parity_bitmaps(
        Ragged.of_lists(pa.array([sorted(left), sorted(right)]))
    )
    assert np.bitwise_count(left_bitmap ^ right_bitmap).sum() <= len(left ^ right)


def test_clusters_match_brute_force_with_small_cells_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "CELL_SETS", 12)
    monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", -1)
    texts = corpus.make_near_duplicate_corpus()
    expected = corpus.components(len(texts), corpus.links(texts))
    clusters_df = jaccard_join.cluster_near_duplicates(
        corpus.with_conflicting_columns(make_documents(spark, texts))
    )
    assert sorted(collect_rows(clusters_df)) == [
        (doc_id, len(corpus.shingles(text)), expected[doc_id])
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (40, 2)])
def test_pairs_and_membership_cover_each_edge_exactly_once(
    spark, monkeypatch, percent, width
):
    monkeypatch.setattr(tiles, "CELL_SETS", 40)
    texts = corpus.make_near_duplicate_corpus()
    pairs_df, membership_df = jaccard_join.find_similar_pairs(
        make_documents(spark, texts), percent, width
    )
    representative_by_id = dict(collect_rows(membership_df))
    expected = set()
    for edge in corpus.links(texts, percent, width):
        left, right = (corpus.shingles(texts[doc_id], width) for doc_id in edge)
        min_id, max_id = sorted(map(representative_by_id.get, edge))
        assert (min_id == max_id) == (left == right)
        if min_id != max_id:
            expected.add((min_id, max_id, len(left & right), len(left | right)))
    assert sorted(collect_rows(pairs_df)) == sorted(expected)


def test_dedup_handles_threshold_ties_long_texts_and_edge_case_ids(spark):
    words = generate_text(1, 10).split()
    long_text = generate_text(2, 300_000)
    rows = [
        (1, " ".join(words[:8])),
        (2, " ".join(words[:7])),
        (3, " ".join(words[2:])),
        (4, long_text),
        (5, apply_random_edits(long_text, 50, 0)),
        (None, long_text),
        *[(6, generate_text(3, 40))] * 2,
        (6, generate_text(4, 40)),
        (7, generate_text(3, 40)),
        (-(2**63), generate_text(4, 41)),
    ]
    docs_df = corpus.with_conflicting_columns(make_documents(spark, rows))
    deduped_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df, "doc_id") == {
        (doc_id,): 1 for doc_id in (1, 3, 4, None, -(2**63))
    }


@pytest.mark.parametrize("texts", [[], [None, "", ""]])
def test_corpus_without_words_has_no_near_duplicates(spark, texts):
    clusters_df = jaccard_join.cluster_near_duplicates(make_documents(spark, texts))
    assert sorted(collect_rows(clusters_df)) == [
        (doc_id, 0, doc_id) for doc_id in range(len(texts))
    ]


def test_exclusive_shingle_counts_ignore_shared_shingles(spark):
    texts = [generate_text(1, 404), generate_text(1, 204), generate_text(2, 404)]
    exclusive_counts = dict(
        collect_rows(
            count_exclusive_shingles(make_documents(spark, texts).repartition(3), 5)
        )
    )
    assert exclusive_counts == {
        0: pytest.approx(100, abs=30),
        2: pytest.approx(200, abs=40),
    }


def test_spanning_mode_connects_large_cluster_with_few_edges(spark):
    texts = [apply_random_edits(generate_text(1, 200), 2, seed) for seed in range(1500)]
    sets = ShingleSets(make_documents(spark, texts), 5)
    edges_df = tiles.find_similarity_edges(
        sets.different, build_prefix_postings(sets.different, 75), 75, spanning=True
    )
    assert edges_df.count() < 6 * len(texts)
    assert collect_multiset(sets.components(edges_df).rows, "component") == {
        (0,): len(texts)
    }


def test_connected_components_of_chain_star_and_random_edges_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_PART", 100)
    random_edges = np.random.default_rng(0).integers(600, 900, (200, 2)).tolist()
    edges = {*zip(range(299), range(1, 300)), *((599, n) for n in range(300, 599))}
    edges |= {(source, target) for source, target in random_edges if source != target}
    result = components.connected_components(
        frame(spark, "source long, target long", edges)
    )
    expected = corpus.components(900, edges)
    assert dict(collect_rows(result.rows, "node", "component")) == {
        node: expected[node] for edge in edges for node in edge
    }


def test_sample_clusters_match_reference_sql(spark, sample_corpus):
    clusters_df = queries.similar_document_groups(spark, sample_corpus)
    assert_matches_sql(
        clusters_df, corpus.read_library_sql("similar_document_groups"), sample_corpus
    )
