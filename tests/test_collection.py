"""Tests for history tables, snapshots and the nightly run, including failure recovery."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from poolgauge.jobs import collect, upkeep
from poolgauge.sources.history import History
from poolgauge.sources.tables import LiveSources
from tests.faults import stopping_before
from tests.rows import (
    at,
    collect_multiset,
    file_rows,
    make_five_pool_history,
    collect_rows,
    make_live_sources,
    pool,
    pool_rows,
    make_file_row,
)

SNAPSHOT_TIME = at("2023-03-12 02:30")


@pytest.fixture
def history(spark, tmp_path):
    """Return a history with four committed runs and an orphaned file row from a fifth."""
    pools, runs = make_five_pool_history(spark)
    files = file_rows(
        spark, make_file_row(2), make_file_row(4), make_file_row(4), make_file_row(5)
    )
    return History(spark, f"{tmp_path}/history").load(runs, pools, files)


def sizes(history: History) -> list[tuple]:
    return sorted(
        collect_rows(upkeep.list_runs(history), "snap_id", "pool_rows", "file_rows")
    )


def test_create_preserves_data_unless_reset(history):
    def get_row_counts() -> list[int]:
        assert all(table.exists() for table in history.tables.values())
        assert all(
            table.read().schema == table.schema for table in history.tables.values()
        )
        return [table.read().count() for table in history.tables.values()]

    history.create()
    assert get_row_counts() == [4, 15, 4, 0]
    history.create(reset=True)
    assert get_row_counts() == [0, 0, 0, 0]


def test_loading_into_non_empty_history_raises(spark, history, small_estate):
    pools, runs = make_five_pool_history(spark)
    with pytest.raises(FileExistsError):
        history.load(runs, pools)
    with pytest.raises(FileExistsError):
        history.continue_from(small_estate)


def test_first_snapshot_has_id_one_and_defaults_to_current_time(spark, tmp_path):
    history = History(spark, str(tmp_path))
    start_time = datetime.now()
    assert collect.take_snapshot(history, make_live_sources(spark)) == 1
    assert (
        start_time <= history.snapshots.read().first().snap_timestamp <= datetime.now()
    )
    assert sizes(history) == [(1, 1, 4)]


@pytest.mark.parametrize(
    "sources",
    [
        dict(pools=[]),
        dict(files=[]),
        dict(aliases=[]),
        dict(pools=[pool("DATA"), pool("FRA")]),
        dict(pools=[pool("DATA"), pool("DATA", number=2)]),
        dict(pools=[pool("DATA"), pool("FRA", number=None)]),
    ],
    ids=["no pools", "no files", "no names", "number twice", "name twice", "no number"],
)
def test_invalid_sources_raise_before_any_write(spark, tmp_path, sources):
    with pytest.raises(collect.InvalidSourcesError):
        collect.take_snapshot(
            History(spark, str(tmp_path)), make_live_sources(spark, **sources)
        )
    assert not list(tmp_path.iterdir())


def test_files_referencing_unrecorded_pool_raise(spark, history):
    orphan_files = file_rows(spark, make_file_row(None, group_number=9))
    with pytest.raises(collect.InvalidSourcesError, match="not recorded"):
        collect.write_run_rows(history, 5, make_live_sources(spark).pools, orphan_files)


@pytest.mark.parametrize("table", ["file_snapshots", "snapshots"])
def test_interrupted_run_is_not_visible_and_retry_overwrites_it(spark, history, table):
    before = (
        sizes(history),
        collect_multiset(history.pools()),
        collect_multiset(history.files()),
    )
    two_pool_sources = make_live_sources(
        spark, pools=[pool("DATA"), pool("GONE", number=2)]
    )
    with stopping_before(history.tables[table].path):
        collect.take_snapshot(history, two_pool_sources, SNAPSHOT_TIME)
    assert (
        sizes(history),
        collect_multiset(history.pools()),
        collect_multiset(history.files()),
    ) == before

    assert collect.take_snapshot(history, make_live_sources(spark), SNAPSHOT_TIME) == 5
    assert sizes(history) == [*before[0], (5, 1, 4)]
    assert (5, SNAPSHOT_TIME) in collect_rows(history.snapshots.read())
    assert collect_multiset(history.pools().filter("snap_id < 5")) == before[1]


def test_source_columns_are_matched_by_name_and_cast_to_schema(spark):
    sources = make_live_sources(spark)
    decimal_group_number = col("group_number").cast("decimal(38,10)")
    raw_pools = sources.pools.withColumns(
        {"group_number": decimal_group_number, "state": lit("MOUNTED")}
    )
    raw_pools = raw_pools.toDF(*map(str.upper, raw_pools.columns))
    pools = LiveSources(raw_pools, sources.files, sources.aliases).pools
    assert (pools.dtypes, collect_rows(pools)) == (
        sources.pools.dtypes,
        collect_rows(sources.pools),
    )


def test_schedule_starts_one_hour_after_setup():
    times = collect.get_scheduled_times(at("2023-01-31 23:30"), runs=2)
    assert times == [at("2023-02-01 00:30"), at("2023-02-02 00:30")]


def test_appended_runs_survive_interrupted_compaction_and_replay(spark, tmp_path):
    history, (pools, runs) = History(spark, str(tmp_path)), make_five_pool_history(
        spark
    )
    files = file_rows(
        spark, *(make_file_row(snap_id, bytes=2**62) for snap_id in (1, 2, 2, 2, 9))
    )
    for batch_filter in ("snap_id = 1", "snap_id IN (2, 3)"):
        history.append_runs(runs.filter(batch_filter), pools, files)
    with stopping_before(history.pool_snapshots.path):
        upkeep.compact_history(history, retain=0)
    assert sizes(history) == [(1, 4, 1), (2, 4, 3), (3, 3, 0)]

    assert upkeep.compact_history(history, retain=0) == []
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    assert history.append_runs(runs, pools, files) == [4]
    assert sorted(
        collect_rows(upkeep.compute_run_totals(history).drop("snap_timestamp"))
    ) == [
        (1, 4, 1, 11_450, 2**62),
        (2, 4, 3, 11_440, 3 * 2**62),
        (3, 3, 0, 11_400, 0),
        (4, 4, 0, 13_800, 0),
    ]
