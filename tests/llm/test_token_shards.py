"""Tests for lossless round trips through token shards. File corruption is simulated."""

import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from poolgauge.llm import queries
from poolgauge.llm.corpus import read_documents, get_tokenizer_path
from poolgauge.llm.seekable_frames import CorruptFile, FrameReader, FrameWriter
from poolgauge.llm.token_shards import read_token_shards, write_token_shards
from tests.llm import corpus
from tests.llm.corpus import make_documents, generate_text
from tests.rows import frame, collect_rows

TOKENIZER_NAME = "byte_bpe_50k.json"


def reference_token_bytes(
    texts: list[str | None], tokenizer_name: str = TOKENIZER_NAME, end_id: int = 0
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(corpus.local_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        struct.pack(f"<{len(encoding) + 1}I", *encoding.ids, end_id)
        for encoding in encodings
    ]


def token_start_offsets(encoded_docs: list[bytes]) -> list[int]:
    return list(
        accumulate(
            (len(token_bytes) // 4 for token_bytes in encoded_docs[:-1]), initial=0
        )
    )


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "März 100%"


@pytest.mark.parametrize(
    ("name", "end_id"), [(TOKENIZER_NAME, 0), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_texts_round_trip_in_order_and_decompress_with_standard_zstd(
    spark, folder, name, end_id
):
    unicode_text = "".join(f"a{chr(code)} {chr(code)}\n b " for code in range(0x3001))
    texts = [*corpus.EDGE_CASE_TEXTS * 2, unicode_text, generate_text(1, 200_000)]
    docs_df = corpus.with_conflicting_columns(
        make_documents(spark, list(enumerate(texts))[::-1])
    )
    write_token_shards(docs_df, str(folder), get_tokenizer_path(name), end_id)

    expected_bytes = reference_token_bytes(texts, name, end_id)
    actual_rows = collect_rows(
        read_token_shards(spark, str(folder)), "doc_id", "start", "token_bytes"
    )
    assert sorted(actual_rows) == list(
        zip(range(len(texts)), token_start_offsets(expected_bytes), expected_bytes)
    )

    compressed = b"".join(path.read_bytes() for path in sorted(folder.glob("*.zst")))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    token_ids = np.frombuffer(decompressed, "<u4" if end_id else "<u2")
    assert token_ids.astype("<u4").tobytes() == b"".join(expected_bytes)


def test_null_ids_sort_last_and_duplicate_ids_can_span_shards(spark, folder):
    rows = [
        (None, "z"),
        (-5, "a"),
        (9, "b"),
        (9, "b"),
        *((7, f"{n}") for n in range(40)),
    ]
    manifest_df = write_token_shards(
        make_documents(spark, rows), str(folder), get_tokenizer_path(TOKENIZER_NAME), 0
    )
    assert manifest_df.filter("7 BETWEEN first_id AND last_id").count() > 1
    stored_df = read_token_shards(spark, str(folder)).orderBy("start")
    assert [doc_id for (doc_id,) in collect_rows(stored_df, "doc_id")] == [
        -5,
        *[7] * 40,
        9,
        9,
        None,
    ]

    lookup_ids_df = frame(
        spark, "doc_id long", [(7,), (7,), (8,), (-9,), (99,), (None,)]
    )
    matched_df = read_token_shards(spark, str(folder), lookup_ids_df).orderBy("start")
    assert collect_rows(matched_df) == collect_rows(stored_df.filter("doc_id = 7"))


def test_corrupt_frame_fails_only_reads_that_include_it(spark, folder):
    texts = [generate_text(seed, 50) for seed in range(400)]
    write_token_shards(
        make_documents(spark, texts), str(folder), get_tokenizer_path(TOKENIZER_NAME), 0
    )
    with min(folder.glob("*.zst")).open("r+b") as shard:
        shard.seek(40)
        shard.write(b"damage")
    intact_df = read_token_shards(
        spark, str(folder), spark.range(1, 400, 2).toDF("doc_id")
    )
    assert collect_rows(intact_df.orderBy("start"), "token_bytes") == list(
        zip(reference_token_bytes(texts[1::2]))
    )
    with pytest.raises(PythonException, match="CorruptFile"):
        read_token_shards(spark, str(folder)).collect()


@pytest.mark.parametrize("kept", [slice(0), slice(-1), slice(1, None)])
def test_rejects_truncated_file(kept):
    buffer = io.BytesIO()
    writer = FrameWriter(buffer, level=1)
    writer.append(b"content")
    writer.finish(b"note")
    assert FrameReader(pa.BufferReader(buffer.getvalue())).note() == b"note"
    with pytest.raises(CorruptFile):
        FrameReader(pa.BufferReader(buffer.getvalue()[kept]))


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, folder):
    def write_empty() -> list:
        empty_df = make_documents(spark, [])
        return collect_rows(
            write_token_shards(
                empty_df, str(folder), get_tokenizer_path(TOKENIZER_NAME), 0
            )
        )

    assert write_empty() == collect_rows(read_token_shards(spark, str(folder))) == []
    assert (
        collect_rows(
            read_token_shards(spark, str(folder), spark.range(1).toDF("doc_id"))
        )
        == []
    )
    with pytest.raises(FileExistsError):
        write_empty()


def test_sample_checksums_match_reference(spark, sample_corpus):
    doc_ids, texts = zip(
        *sorted(collect_rows(read_documents(spark, sample_corpus), "doc_id", "text"))
    )
    expected_bytes = reference_token_bytes(texts)
    assert sorted(collect_rows(queries.stored_token_ids(spark, sample_corpus))) == [
        (doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for doc_id, start, token_bytes in zip(
            doc_ids, token_start_offsets(expected_bytes), expected_bytes
        )
    ]
