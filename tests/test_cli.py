"""End-to-end tests for the command-line interface."""

import csv
import shutil
from pathlib import Path

import pytest

from poolgauge.cli import main
from poolgauge.sources.history import History
from poolgauge.sources.tables import Tables
from poolgauge.streaming.reports import LatestPoolState
from tests.rows import make_five_pool_history, collect_rows, make_live_sources


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run_command(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out.strip()

    return run_command


def test_init_from_archive_then_snapshot_export_and_reload(
    spark, run, small_estate, tmp_path
):
    history = History(spark, f"{tmp_path}/history")
    run(f"init --history {history.folder} --archive {small_estate}")
    run(
        f"snapshot --sources {small_estate} --history {history.folder} --at 2030-01-01T02:30"
    )
    export_path = run(
        f"export daily-pools --data {history.folder} --output {tmp_path}/report"
    )
    run(f"load --reports {export_path} --history {history.folder}")
    run(f"backfill --reports {export_path} --history {history.folder}")

    new_readings = history.pool_history.read().filter("year(snap_timestamp) = 2030")
    assert new_readings.count() == Tables(spark, small_estate).src_pool.count()

    command = (
        f"forecast --data {history.folder} --output {tmp_path}/forecast --months 1 2"
    )
    for report_path in (run(command), run(f"{command} --flat")):
        assert spark.read.parquet(report_path).first().max_timestamp == "2030-03-01"


@pytest.mark.parametrize("option, ending", [("", "csv.gz"), ("--plain", "csv")])
def test_nightly_pool_report_loads_gzipped_or_plain(
    spark, run, tmp_path, option, ending
):
    sources, (pools, runs) = make_live_sources(spark), make_five_pool_history(spark)
    for name, df in {
        "pool": sources.pools,
        "file": sources.files,
        "alias": sources.aliases,
    }.items():
        df.write.parquet(f"{tmp_path}/live/src_{name}.parquet")
    history = History(spark, f"{tmp_path}/history").create().load(runs, pools)
    path_args = (
        f"--sources {tmp_path}/live --history {history.folder} --output {tmp_path}/out"
    )
    run(f"nightly {path_args} --at 2023-03-12T02:30 {option}")
    assert {
        file.name.partition(".")[2] for file in tmp_path.glob("out/*.csv/part-*")
    } == {ending}

    run(f"load --reports {tmp_path}/out/daily_pool.csv --history {history.folder}")
    assert history.pool_history.read().count() == 11 + 1
    assert spark.read.parquet(f"{history.folder}/rejected_lines").isEmpty()


def test_flat_forecast_combines_collected_and_loaded_readings(spark, run, tmp_path):
    pools, runs = make_five_pool_history(spark)
    history = History(spark, f"{tmp_path}/history").load(runs, pools)
    for year in (2021, 2022):
        (tmp_path / f"{year}.csv").write_text(
            f"FRA,{year}-01-01 00:00:00,5000,0,0,2000\n"
        )
    run(f"load --append --reports {tmp_path}/2021.csv --history {history.folder}")
    for _ in range(2):
        run(f"backfill --reports {tmp_path}/2022.csv --history {history.folder}")
    assert history.pool_history.read().count() == 15 + 2

    report_path = run(
        f"forecast --flat --data {history.folder} --output {tmp_path}/forecast"
    )
    days = [
        day for (day,) in collect_rows(spark.read.parquet(report_path), "s_timestamp")
    ]
    assert days[:5] == [
        "2021-01-01",
        "2022-01-01",
        "2023-01-29",
        "2023-02-08",
        "2023-02-28",
    ]


def test_custom_report_uses_requested_header(run, small_estate, tmp_path):
    report_args = "pool_snapshots Pool=name snaptime Spare,MB=free_mb-usable_file_mb"
    output_dir = run(
        f"report {report_args} --data {small_estate} --output {tmp_path}/spare.csv"
    )
    assert (
        min(Path(output_dir).glob("*.csv"))
        .read_text()
        .startswith('Pool,snaptime,"Spare,MB"\n')
    )


def test_stream_processes_available_data_and_terminates(
    spark, run, small_estate, tmp_path
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{small_estate}/pool_feed.parquet", tmp_path / "inbox")
    run(f"stream latest-state --inbox {tmp_path}/inbox --output {tmp_path}/state")
    assert (
        LatestPoolState(spark, f"{tmp_path}/state")
        .result()
        .filter("name = 'DATA'")
        .count()
        == 1
    )


@pytest.mark.parametrize(
    "line",
    [
        "query unknown --data d",
        "stream ingest --inbox i --output o",
        "nightly --history h",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
