"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import hashlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from poolgauge.llm import queries
from poolgauge.llm.arrays import Ragged
from poolgauge.llm.byte_bpe import ByteBpe, parse_ranks
from poolgauge.llm.corpus import read_documents, get_tokenizer_path
from poolgauge.llm.merge_tree import PairMerger
from poolgauge.llm.pieces import SPLIT_PATTERN
from tests.llm import corpus
from tests.llm.corpus import make_documents, generate_text
from tests.rows import collect_rows


@cache
def ranks(name: str = queries.RANK_FILE) -> dict[bytes, int]:
    return parse_ranks(Path(corpus.local_tokenizer_path(name)).read_text())


@cache
def library(
    name: str = queries.RANK_FILE, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks(name), special_tokens={}
    )


@cache
def merger() -> PairMerger:
    return PairMerger(ranks())


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaalehté", max_size=70), max_size=6), st.sampled_from([1, 20]))
def test_per_word_and_batched_merges_match_tiktoken(words, n_copies):
    merged = merger().merge(Ragged.of_bytes(pa.array(words * n_copies, pa.string())))
    assert [ids.tolist() for ids in merged] == list(
        map(library().encode_ordinary, words)
    ) * n_copies


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        (queries.RANK_FILE, SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", r"\S+\s*|\s+"),
    ],
)
def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, name, pattern):
    unicode_range_text = "".join(
        f"{chr(code_point)} x {chr(code_point)}\n" for code_point in range(0x3100)
    )
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        unicode_range_text,
        "x" + "a" * 30_000,
        generate_text(1, 200_000),
    ]
    bpe = ByteBpe(spark, get_tokenizer_path(name), pattern)
    documents_df = corpus.with_conflicting_columns(make_documents(spark, texts))
    encoded_df = documents_df.withColumn("ids", bpe.encode("text"))
    for text, (ids, decoded) in zip(
        texts, collect_rows(encoded_df, "ids", bpe.decode("ids")), strict=True
    ):
        assert decoded == (text or "").encode()
        assert ids == library(name, pattern).encode_ordinary(text or "")


def test_handles_empty_and_null_input_and_rejects_unknown_token_id(spark):
    bpe = ByteBpe(spark, get_tokenizer_path(queries.RANK_FILE))
    assert collect_rows(make_documents(spark, []), bpe.encode("text")) == []
    assert collect_rows(spark.range(1), bpe.decode(lit(None).cast("array<int>"))) == [
        (b"",)
    ]
    with pytest.raises(PythonException, match="IndexError"):
        collect_rows(spark.range(1), bpe.decode(lit([50_256])))


def test_sample_corpus_digests_match_tiktoken(spark, sample_corpus):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library().encode_ordinary(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    documents = collect_rows(read_documents(spark, sample_corpus), "doc_id", "text")
    assert collect_rows(queries.bpe_round_trip(spark, sample_corpus)) == [
        build_expected_row(*row) for row in documents
    ]
