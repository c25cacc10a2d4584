"""Tests for token counts from the compiled transducer against the `tokenizers` library."""

import sys
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from poolgauge.llm import chunk_scan, queries
from poolgauge.llm.corpus import read_documents, get_tokenizer_path
from poolgauge.llm.token_counts import CompiledTokenizer, TokenCounter
from tests.llm import corpus
from tests.llm.corpus import make_documents, generate_text
from tests.rows import collect_rows

TOKENIZER_NAME = "word_bpe_49k.json"


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(corpus.local_tokenizer_path(TOKENIZER_NAME))


@cache
def compiled() -> CompiledTokenizer:
    return CompiledTokenizer(
        Path(corpus.local_tokenizer_path(TOKENIZER_NAME)).read_text()
    )


def reference_token_counts(texts: list[str | None]) -> list[int]:
    encodings = library().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return list(map(len, encodings))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("aaalehtsrdvm''!. 1É́", max_size=200) | st.text(), min_size=1))
def test_counts_match_reference_for_arbitrary_texts(texts):
    assert compiled().count(texts).tolist() == reference_token_counts(texts)


def test_counts_match_reference_across_unicode_planes():
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 61)]
    texts = [f"a{chr(code)}'s {chr(code)}{chr(code)}́!" for code in code_points]
    assert compiled().count(texts).tolist() == reference_token_counts(texts)


def test_word_can_span_scans_and_transducer_resets(monkeypatch):
    monkeypatch.setattr(chunk_scan, "CHUNKS_PER_SCAN", 7)
    monkeypatch.setattr(chunk_scan, "MAX_TRANSITIONS", 10)
    texts = [
        "x" + "a" * 3000,
        "",
        generate_text(1, 500).replace(" ", ""),
        "b" + "ha" * 999,
        "!" * 2001,
    ]
    assert compiled().count(texts).tolist() == reference_token_counts(texts)


def test_prefix_scan_matches_sequential_chunk_evaluation():
    exit_states, counts = np.random.default_rng(0).integers(3, size=(2, 37, 3))
    composed_states, composed_counts = chunk_scan.compose_prefixes(exit_states, counts)
    states, totals = np.arange(3), 0
    for chunk in range(len(exit_states)):
        states, totals = exit_states[chunk, states], totals + counts[chunk, states]
        assert (composed_states[chunk] == states).all() and (
            composed_counts[chunk] == totals
        ).all()


def test_handles_edge_case_long_and_duplicate_texts_and_empty_input(spark):
    count_col = TokenCounter(spark, get_tokenizer_path(TOKENIZER_NAME)).count("text")
    texts = [*corpus.EDGE_CASE_TEXTS * 2, generate_text(1, 300_000)]
    count_rows = collect_rows(
        corpus.with_conflicting_columns(make_documents(spark, texts)), count_col
    )
    assert [n_tokens for (n_tokens,) in count_rows] == reference_token_counts(texts)
    assert collect_rows(make_documents(spark, []), count_col) == []


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="can be compiled"):
        TokenCounter(spark, get_tokenizer_path("byte_bpe_50k.json"))


def test_sample_counts_match_reference(spark, sample_corpus):
    doc_ids, texts = zip(
        *collect_rows(read_documents(spark, sample_corpus), "doc_id", "text")
    )
    assert collect_rows(queries.token_counts(spark, sample_corpus)) == [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 2048)
        for doc_id, text, n_tokens in zip(doc_ids, texts, reference_token_counts(texts))
    ]
