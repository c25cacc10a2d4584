"""Tests that larger histories increase task count, not task size, and avoid needless shuffles."""

import pytest
from pyspark.sql import DataFrameWriter

from poolgauge import task_sizes
from poolgauge.jobs.upkeep import compact_history
from poolgauge.operators.databases import database_byte_days, growth_by_file_type
from poolgauge.operators.trends import trend_change_point
from poolgauge.sources.history import History
from tests import rows

PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def files(spark):
    """Return 500 file rows for each of four snapshots, with one partition per snapshot."""
    records = (
        rows.make_file_row(snap_id, number)
        for snap_id in range(1, 5)
        for number in range(500)
    )
    return (
        rows.file_rows(spark, *records)
        .repartitionByRange(4, "snap_id")
        .localCheckpoint()
    )


def test_config_is_restored_after_overlapping_contexts_and_exception(spark, settings):
    settings({SPLIT: "1m"})
    original_conf = spark.conf.getAll
    first_context = task_sizes.small_tasks(spark, 1000 * task_sizes.ROWS_PER_TASK)
    first_context.__enter__()
    with pytest.raises(OSError), task_sizes.small_tasks(spark):
        first_context.__exit__(None, None, None)
        assert (spark.conf.get(PARTITIONS), spark.conf.get(SPLIT)) == (
            "1000",
            str(1 << 20),
        )
        raise OSError
    assert spark.conf.getAll == original_conf


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Record a (path, physical plan) pair for each subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        writer._df.explain()
        plans.append((path, capsys.readouterr().out))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def test_clustered_snapshots_are_written_and_compacted_without_shuffle(
    spark, files, tmp_path, written_plans
):
    history, (pools_df, snapshots_df) = History(
        spark, str(tmp_path)
    ), rows.make_five_pool_history(spark)
    history.append_runs(snapshots_df, pools_df, files)
    compact_history(history)
    plans = [plan for path, plan in written_plans if "/file_snapshots/" in path]
    assert ["Exchange" in plan for plan in plans] == [False, False]
    stored_df = history.file_snapshots.read()
    assert (rows.collect_multiset(stored_df), len(stored_df.inputFiles())) == (
        rows.collect_multiset(files),
        1,
    )


def test_unclustered_snapshots_are_written_to_one_file_each(spark, files, tmp_path):
    history, (pools_df, snapshots_df) = History(
        spark, str(tmp_path)
    ), rows.make_five_pool_history(spark)
    history.append_runs(snapshots_df, pools_df, files.repartition(8).localCheckpoint())
    stored_df = history.file_snapshots.read()
    assert (rows.collect_multiset(stored_df), len(stored_df.inputFiles())) == (
        rows.collect_multiset(files),
        4,
    )


def test_change_point_partitions_scale_with_reading_count(spark, monkeypatch):
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 30)
    pool_names = [
        f"pool{number}" for number in range(spark.sparkContext.defaultParallelism + 3)
    ]
    result_df = trend_change_point(
        rows.make_daily_readings(spark, **dict.fromkeys(pool_names, range(30)))
    )
    assert result_df.rdd.getNumPartitions() == len(pool_names)
    assert rows.collect_multiset(result_df, "name", "readings") == {
        (name, 30): 1 for name in pool_names
    }


@pytest.mark.parametrize(
    "summary, column, sizes",
    [
        (database_byte_days, "byte_days", [3 * 5000, 28 * 5000]),
        (growth_by_file_type, "space_allocated", [5000] * 3),
    ],
)
def test_database_aggregation_partitions_scale_with_file_count(
    spark, files, monkeypatch, written_plans, summary, column, sizes
):
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 8)
    result_df = summary(files, rows.make_five_pool_history(spark)[1])
    assert sorted(size for (size,) in rows.collect_rows(result_df, column)) == sizes
    [(_, plan)] = written_plans
    assert ", 250), ENSURE_REQUIREMENTS" in plan
