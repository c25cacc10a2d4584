"""Tests for loading report files. The malformed lines are synthetic."""

import pytest

from poolgauge.jobs import loads
from poolgauge.schemas import POOL_HISTORY, REPORT_LINES
from poolgauge.sources.outputs import Table
from poolgauge.sources.report_files import read_report_files
from tests.faults import stopping_before
from tests.rows import at, collect_multiset, make_five_pool_history, frame, collect_rows

VALID_CSV_LINE = "DATA,2023-03-12 02:30:00,10,-1,007,4"
EXPECTED_READING = ("DATA", at("2023-03-12 02:30"), 10, -1, 7, 4)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table", POOL_HISTORY)


def report(spark, *texts):
    return frame(
        spark,
        REPORT_LINES,
        [(1, line_no, text) for line_no, text in enumerate(texts, 1)],
    )


def test_line_numbers_are_continuous_across_input_splits(spark, settings, tmp_path):
    texts = [f"line {line_no}\r" if line_no % 7 else "" for line_no in range(1, 300)]
    (tmp_path / "long.csv").write_text("\n".join(texts))
    (tmp_path / "short.csv").write_text("only\rline\n")
    settings({"spark.sql.files.maxPartitionBytes": "400"})
    lines = read_report_files(spark, str(tmp_path)).orderBy("report_id", "line_no")
    assert collect_rows(lines, "line_no", "line_text") == [
        *enumerate(texts, 1),
        (1, "only\rline"),
    ]


def test_directory_of_part_files_is_read_as_one_report(spark, tmp_path):
    (tmp_path / "März 2023").mkdir()
    (tmp_path / "März 2023/part-00000.txt").write_text("a\n")
    (tmp_path / "März 2023/part-00001 ü.txt").write_text("b\nc\n")
    lines = read_report_files(spark, str(tmp_path))
    assert sorted(collect_rows(lines, "line_no", "line_text")) == list(
        enumerate("abc", 1)
    )
    assert len(collect_multiset(lines, "report_id")) == 1


def test_quarantines_only_malformed_lines_from_start_marker_onward(
    spark, table, tmp_path
):
    lines = report(
        spark, "banner", VALID_CSV_LINE, "BEGIN", "", VALID_CSV_LINE, "footer"
    )
    loads.load_reports(lines, table, f"{tmp_path}/quarantine", start="^BEGIN")
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert sorted(collect_rows(quarantine, "line_no", "line_text")) == [
        (3, "BEGIN"),
        (6, "footer"),
    ]
    assert collect_rows(table.read()) == [EXPECTED_READING]


def test_interrupted_load_leaves_table_unchanged(spark, table, tmp_path):
    loads.load_reports(report(spark, VALID_CSV_LINE), table, f"{tmp_path}/quarantine")
    with stopping_before(table.path):
        loads.load_reports(report(spark, ",,,,,"), table, f"{tmp_path}/quarantine")
    assert collect_rows(table.read()) == [EXPECTED_READING]


def test_append_loads_each_line_exactly_once_despite_interruption(
    spark, table, tmp_path
):
    quarantine = Table(spark, f"{tmp_path}/quarantine", loads.REJECTED_LINES)
    table.overwrite(frame(spark, POOL_HISTORY, [EXPECTED_READING]))
    existing_files = set(table.read().inputFiles())
    first = report(spark, "banner", VALID_CSV_LINE)
    second = report(spark, VALID_CSV_LINE, VALID_CSV_LINE, "footer")
    loads.append_reports(first, table, quarantine)
    with stopping_before(table.path):
        loads.append_reports(second, table, quarantine)
    assert collect_multiset(table.read()) == {EXPECTED_READING: 2}

    for lines in (second, first):
        loads.append_reports(lines, table, quarantine)
    assert collect_multiset(table.read()) == {
        EXPECTED_READING: 4
    } and existing_files < set(table.read().inputFiles())
    assert sorted(collect_rows(quarantine.read(), "line_text")) == [
        ("banner",),
        ("footer",),
    ]


def test_backfill_is_insert_only_and_idempotent(spark, table):
    existing_row = ("DATA", at("2023-03-12 02:30:00.7"), 1, 1, 1, 1)
    table.overwrite(frame(spark, POOL_HISTORY, [existing_row, existing_row]))
    backfill_key = "DATA,2022-01-01 00:00:00"
    null_key_lines = ["DATA,,3,,,", ",2022-01-01 00:00:00,4,,,"]
    lines = report(
        spark,
        VALID_CSV_LINE,
        f"{backfill_key},1,,,",
        f"{backfill_key},2,,,",
        *null_key_lines,
    )
    for _ in range(2):
        loads.backfill(lines, table)
        assert collect_multiset(table.read()) == {
            existing_row: 2,
            ("DATA", at("2022-01-01"), 2, None, None, None): 1,
        }
