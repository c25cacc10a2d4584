"""Tests for WARC round trips and corruption recovery, using synthetic pages and corruption."""

import gzip
import hashlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnotnull

from poolgauge.llm import queries
from poolgauge.llm.corpus import PAGES
from poolgauge.llm.warc import index_pages, read_warc, write_warc
from poolgauge.llm.warc_records import Gap, Record, serialize_record, recover_records
from tests.comparison import assert_matches_sql
from tests.llm import corpus
from tests.llm.corpus import generate_text
from tests.rows import collect_multiset, frame, collect_rows

BLOCKS = [generate_text(seed, 40 * seed).encode() for seed in range(5)]


def make_warc_records(compress: bool) -> list[bytes]:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2024-01-01",
    }
    return [serialize_record(headers, block, compress) for block in BLOCKS]


def read_blocks_and_errors(archive: bytes, **kwargs: int) -> list[bytes | str]:
    entries = recover_records(io.BytesIO(archive), **kwargs)
    return [
        entry.problem if isinstance(entry, Gap) else entry.block for entry in entries
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.integers(0, 700),
    st.integers(0, 900),
    st.binary(),
)
def test_recovery_skips_only_corrupt_record_and_covers_all_bytes(
    compress, index, offset, n_deleted, garbage
):
    records = make_warc_records(compress)
    records[index] = (
        records[index][:offset] + garbage + records[index][offset + n_deleted :]
    )
    archive = b"".join(records)
    entries = list(recover_records(io.BytesIO(archive)))
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    assert blocks in (BLOCKS, BLOCKS[:index] + BLOCKS[index + 1 :])
    end_offsets = [entry.offset + entry.length for entry in entries]
    assert [entry.offset for entry in entries] + [len(archive)] == [0, *end_offsets]


@pytest.mark.parametrize(
    ("sound", "damaged", "problem"),
    [
        (b"WARC/1.1", b"WARC/9.9", "no version line"),
        (b"WARC-Date", b"WARC Date", "malformed header field"),
        (b"WARC-Date", b"WARC-Data", "missing header field"),
        (b"Length: ", b"Length: -", "malformed content length"),
        (b"Length: ", b"Length: 1", "record does not end at its content length"),
        (b"Length: ", b"Length: 99999999", "oversized record"),
        (BLOCKS[1], BLOCKS[1].upper(), "wrong block digest"),
    ],
)
def test_gap_reports_failed_validation_check(sound, damaged, problem):
    records = make_warc_records(compress=False)
    records[1] = records[1].replace(sound, damaged)
    assert read_blocks_and_errors(b"".join(records)) == [
        BLOCKS[0],
        problem,
        *BLOCKS[2:],
    ]


def test_reads_format_variants_from_other_writers():
    uncompressed = b"".join(make_warc_records(compress=False)).replace(
        b"WARC/1.1", b"WARC/1.0"
    )
    with_folded_headers = uncompressed.replace(b"WARC-Date: ", b"warc-date:\r\n\t")
    assert (
        read_blocks_and_errors(with_folded_headers)
        == read_blocks_and_errors(gzip.compress(with_folded_headers))
        == BLOCKS
    )
    assert read_blocks_and_errors(
        gzip.compress(with_folded_headers), max_record_bytes=999
    ) == ["oversized gzip member"]
    assert read_blocks_and_errors(b"") == []


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path, compress):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = generate_text(1, 400_000)
    nested_record = make_warc_records(compress=False)[1].decode()
    non_revisit_payloads = [small_html, small_html, None, "", long_html, nested_record]
    expected = [
        ((1, "http://a.example/\r\nWARC-Type: x", large_html), 3),
        ((None, None, large_html), 3),
        *[((3, "http://a.example/WARC/1.1", large_html), None)] * 2,
        *(
            ((page_id, "", html), None)
            for page_id, html in enumerate(non_revisit_payloads, 4)
        ),
    ]
    pages_df = frame(spark, PAGES, [page for page, _ in expected])
    output_dir = f"{tmp_path}/März 100%"
    write_warc(corpus.with_conflicting_columns(pages_df), output_dir, compress=compress)

    index_rows = collect_rows(index_pages(read_warc(spark, output_dir)).drop("url"))
    assert len(index_rows) == len(expected)
    for (page_id, _, html), original_id in expected:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        assert (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            original_id,
        ) in index_rows


def test_corrupt_response_is_quarantined_and_its_revisit_is_still_indexed(
    spark, tmp_path
):
    pages_df = frame(
        spark, PAGES, [(2, "u", "x" * 1000), (1, "u", "x" * 1000), (0, "u", "y")]
    )
    write_warc(pages_df.coalesce(1), f"{tmp_path}/warc")
    [archive_path] = tmp_path.glob("warc/*.warc.gz")
    archive_path.write_bytes(
        archive_path.read_bytes()[:50] + archive_path.read_bytes()[60:]
    )

    entries_df = read_warc(spark, f"{tmp_path}/warc")
    assert collect_rows(entries_df.filter(isnotnull("problem")), "offset") == [(0,)]
    assert collect_multiset(index_pages(entries_df), "page_id", "payload_bytes") == {
        (1, None): 1,
        (0, 1): 1,
    }


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_warc(frame(spark, PAGES, []), f"{tmp_path}/warc").isEmpty()
    assert index_pages(read_warc(spark, f"{tmp_path}/warc")).isEmpty()


def test_sample_pages_match_reference_sql(spark, sample_corpus):
    archived_df = queries.archived_pages(spark, sample_corpus)
    assert_matches_sql(
        archived_df, corpus.read_library_sql("archived_pages"), sample_corpus
    )
