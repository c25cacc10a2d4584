"""Helpers for building small test DataFrames and collecting results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from poolgauge import schemas
from poolgauge.operators.hierarchy import ROOT_INDEX_MODULUS
from poolgauge.sources.tables import LiveSources

# Parent index of the top-level entries in pool 1.
ROOT_INDEX = ROOT_INDEX_MODULUS


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or dicts (missing columns are null)."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df: DataFrame, *columns) -> Counter:
    """Collect rows into a Counter, optionally selecting columns. Keeps duplicates, not order."""
    return Counter(collect_rows(df, *columns))


def headers(spark: SparkSession, timestamps: dict[int, str | None]) -> DataFrame:
    return frame(
        spark,
        schemas.SNAPSHOTS,
        [(snap_id, at(ts)) for snap_id, ts in timestamps.items()],
    )


def pool(name, snap_id=None, total=1000, usable=500, number=1) -> dict:
    """Build a pool row. Free and usable space differ so tests catch reads of the wrong column."""
    return dict(
        group_number=number,
        name=name,
        snap_id=snap_id,
        type="EXTERN",
        total_mb=total,
        free_mb=None if usable is None else usable + 100,
        required_mirror_free_mb=100,
        usable_file_mb=usable,
    )


def pool_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.POOL_SNAPSHOTS, rows)


def make_file_row(snap_id, number=1, space_allocated=10, **overrides) -> dict:
    return (
        dict(
            snap_id=snap_id,
            group_number=1,
            file_number=number,
            incarnation=1,
            db_name="sales",
            full_path=f"+DATA/SALES/DATAFILE/f{number}",
            space_allocated=space_allocated,
            file_type="DATAFILE",
        )
        | overrides
    )


def file_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, schemas.FILE_SNAPSHOTS, rows)


def make_feed_message(
    feed_id, snap_id, snap_time, arrived=None, name="DATA", **pool_kwargs
) -> dict:
    """Build a feed message for a pool reading. Arrival time defaults to the snapshot time."""
    timestamps = dict(snap_timestamp=at(snap_time), arrived_at=at(arrived or snap_time))
    return dict(pool(name, snap_id, **pool_kwargs), feed_id=feed_id, **timestamps)


def folder(name, parent_index, reference_index) -> tuple:
    return (1, name, parent_index, reference_index, -1, -1, "Y", "Y")


def file_name(name, parent_index, number=256, incarnation=1, flag="N") -> tuple:
    return (1, name, parent_index, ROOT_INDEX + 999, number, incarnation, flag, "Y")


def make_live_sources(
    spark: SparkSession, pools=None, files=None, aliases=None
) -> LiveSources:
    """Build live sources, by default with one pool and two files.

    One file has two aliases. Three more aliases are invalid: stale, orphaned and unflagged.
    """
    default_files = [
        (1, 256, 1, 8192, 2, 16384, 20000, "DATAFILE", at("2023-02-01 10:00:00.75")),
        (1, 257, 1, 512, 1, 512, 1000, "PARAMETERFILE", at("2023-01-01 09:00:00")),
    ]
    default_aliases = [
        folder("SALES", ROOT_INDEX, ROOT_INDEX + 1),
        folder("DATAFILE", ROOT_INDEX + 1, ROOT_INDEX + 2),
        file_name("users.256", ROOT_INDEX + 2),
        file_name("users.dbf", ROOT_INDEX + 1),
        file_name("init.cfg", ROOT_INDEX, 257),
        file_name("stale", ROOT_INDEX + 1, incarnation=9),
        file_name("orphan", ROOT_INDEX + 77, 257),
        file_name("noflag", ROOT_INDEX + 1, 257, flag=None),
    ]
    return LiveSources(
        frame(spark, schemas.SRC_POOL, [pool("DATA")] if pools is None else pools),
        frame(spark, schemas.SRC_FILE, default_files if files is None else files),
        frame(
            spark, schemas.SRC_ALIAS, default_aliases if aliases is None else aliases
        ),
    )


def make_five_pool_history(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return pool rows and snapshot headers for growing, flat, shrinking, new and retired pools."""
    timestamps = [
        "2023-01-29 06:00",
        "2023-02-08 06:00",
        "2023-02-08 18:00",
        "2023-02-28 06:00",
    ]
    total_and_usable = {
        "DATA": [(10000, 9000), (10000, 8900), (10000, 8890), (12000, 10700)],
        "FRA": [(5000, 1000)] * 4,
        "RECO": [(2000, 1400), (2000, 1500), (2000, 1510), (2000, 1700)],
        "ARCH": [None, None, None, (500, 400)],
        "OLD": [(100, 50), (100, 40), None, None],
    }
    rows = [
        pool(name, snap_id, *sizes, number=number)
        for number, (name, series) in enumerate(total_and_usable.items(), start=1)
        for snap_id, sizes in enumerate(series, start=1)
        if sizes
    ]
    return pool_rows(spark, *rows), headers(spark, dict(enumerate(timestamps, start=1)))


def make_daily_readings(spark: SparkSession, **usage_by_pool) -> DataFrame:
    """Build daily readings for 10,000 MB pools starting 2023-01-01. None marks a missing day."""
    rows = [
        (name, date(2023, 1, 1) + timedelta(day), used, 10_000, 10_000 - used)
        for name, series in usage_by_pool.items()
        for day, used in enumerate(series)
        if used is not None
    ]
    schema = "name string, snap_day date, space_used long, total_mb long, usable_file_mb long"
    return frame(spark, schema, rows)
