"""Tests for atomic table writes and scratch storage."""

from datetime import date
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from poolgauge.schemas import DATE, LONG, STRING, build_schema
from poolgauge.sources.outputs import IdempotencyKey, Table
from poolgauge.sources.scratch import release_scratch, create_scratch_folder, stage
from tests.rows import frame, collect_rows

SCHEMA = build_schema(note=STRING, run=LONG)


@pytest.fixture
def notes(spark):
    """Return a DataFrame factory where `a=1` creates a row with note `a` and run 1."""
    return lambda **run_by_note: frame(spark, SCHEMA, run_by_note.items()).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table", SCHEMA, partition_by="run")


def content(df) -> str:
    return " ".join(sorted(f"{note}{run}" for note, run in collect_rows(df)))


def test_unwritten_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert (table.read().schema, table.read().count()) == (SCHEMA, 0)


def test_writes_apply_in_order(table, notes):
    table.overwrite(notes(a=1, b=2, c=3))
    table.append(notes(d=2, e=-4))
    table.replace(notes(f=2), [2, 3])
    table.append(notes(g=2))
    assert content(table.read()) == "a1 e-4 f2 g2"
    assert content(table.read([1, -4, 9])) == "a1 e-4"
    assert content(table.read([])) == ""
    assert table.read().schema == SCHEMA


def test_table_supports_date_partitions(spark, tmp_path):
    schema = build_schema(note=STRING, day=DATE)
    days = [date(2023, 1, 1), date(2023, 1, 2)]
    table = Table(spark, str(tmp_path), schema, partition_by="day")
    table.overwrite(frame(spark, schema, zip("ab", days)))
    table.replace(frame(spark, schema, [("c", days[1])]), days[1:])
    assert sorted(collect_rows(table.read())) == list(zip("ac", days))


@pytest.mark.parametrize(
    "change", [Table.overwrite, Table.append, lambda table, df: table.replace(df, [1])]
)
def test_failed_write_leaves_table_unchanged(spark, table, notes, change):
    table.append(notes(a=1))
    failing_expr = "if(id < 3, 'new', raise_error('disk full')) AS note"
    with pytest.raises(SparkRuntimeException):
        change(
            table, spark.range(4, numPartitions=4).selectExpr(failing_expr, "1 AS run")
        )
    assert content(table.read()) == "a1"
    table.append(notes(b=1))
    assert content(table.read()) == "a1 b1"


def test_self_overwrite_preserves_snapshot_isolation(table, notes):
    table.overwrite(notes(a=1))
    original_df = table.read()
    table.overwrite(original_df.withColumn("run", col("run") + 1))
    assert (content(original_df), content(table.read())) == ("a1", "a2")


def test_append_with_idempotency_key_applies_once_across_overwrite(table, notes):
    table.append(notes(a=1), once=IdempotencyKey("some-query", 7))
    table.overwrite(table.read())
    table.append(notes(a=1), once=IdempotencyKey("some-query", 7))
    table.append(notes(a=1), once=IdempotencyKey("some-query", 70))
    assert content(table.read()) == "a1 a1"


def test_append_raises_on_missing_column(table, notes):
    with pytest.raises(AnalysisException):
        table.append(notes(a=1).drop("note"))


def test_linked_data_is_not_copied_or_modified(spark, table, notes, tmp_path):
    notes(a=1, b=2).write.parquet(f"{tmp_path}/archive")
    table.link(f"{tmp_path}/archive")
    assert not list(Path(table.path).rglob("*.parquet"))
    table.replace(notes(c=2), [2])
    assert content(table.read()) == "a1 c2"
    assert content(spark.read.parquet(f"{tmp_path}/archive")) == "a1 b2"


def test_superseded_paths_contain_exactly_the_inactive_files(table, notes):
    table.append(notes(a=1))
    table.overwrite(notes(b=1))
    table.append(notes(c=2, d=3))
    table.replace(notes(e=2), [2])
    active_files = {
        Path(file.removeprefix("file://")) for file in table.read().inputFiles()
    }
    all_files = set(Path(table.path).rglob("*.parquet"))
    assert (len(all_files), len(active_files)) == (5, 3)
    superseded_files = {
        file for path in table.superseded() for file in Path(path).rglob("*.parquet")
    }
    assert superseded_files == all_files - active_files


def test_table_auto_compacts(spark, tmp_path, notes):
    table = Table(spark, str(tmp_path), SCHEMA, max_changes=3)
    for run in range(7):
        table.append(notes(a=run))
    assert (table.read().count(), len(table.read().inputFiles())) == (7, 2)


def test_staging_uses_checkpoint_dir_and_cleans_up_only_its_own_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged = stage(spark.range(5), total=F.sum("id"))
    assert (staged.count, staged.metrics, Path(staged.folder).parent) == (
        5,
        {"total": 10},
        checkpoint_dir,
    )

    other_job_dir = checkpoint_dir / "poolgauge-step-of-another-job"
    other_job_dir.mkdir()
    release_scratch(spark)
    assert other_job_dir.exists()
    assert not Path(staged.folder).exists()


def test_scratch_does_not_fall_back_to_local_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: None)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda self: None)
    assert create_scratch_folder(spark, "step").startswith("file:")

    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "step")
