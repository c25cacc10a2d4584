"""Per-database space metrics: growth, forecasts, pool share and storage chargeback."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    unix_date,
)

from poolgauge.functions.paths import default_db_name
from poolgauge.functions.regression import fit_linear_regression, predict_linear
from poolgauge.functions.times import add_months_to_date
from poolgauge.operators.file_states import (
    GROWTH_FILE_TYPES,
    filter_latest_file_run,
    file_days,
    of_growth_types,
    deduplicate_files,
)
from poolgauge.operators.forecast import HORIZON_MONTHS
from poolgauge.operators.graph import connected_components
from poolgauge.operators.readings import join_daily_runs, latest_dated_run_per_day
from poolgauge.operators.skew import rank_descending, force_shuffle
from poolgauge.sources.scratch import stage
from poolgauge.task_sizes import small_tasks


def growth_by_file_type(
    files: DataFrame, snapshots: DataFrame, types: Sequence[str] = GROWTH_FILE_TYPES
) -> DataFrame:
    """Aggregate deduplicated file counts and space by day, database and growth file type."""
    growth = (
        _daily_files(of_growth_types(files, types), snapshots)
        .groupBy("snap_day", _db_name_column(), "file_type")
        .agg(
            count("*").alias("files"),
            F.sum("bytes").alias("bytes"),
            F.sum("space_allocated").alias("space_allocated"),
        )
    )
    return _materialize_summary(growth, files)


def database_forecast(
    files: DataFrame, snapshots: DataFrame, months: Sequence[int] = HORIZON_MONTHS
) -> DataFrame:
    """Forecast the space of each database's growth file types from its last observed day."""
    forecast_day = add_months_to_date("last_day", col("months"))
    forecast = (
        _daily_files(of_growth_types(files), snapshots)
        .groupBy(_db_name_column(), "snap_day")
        .agg(_total_space())
        .groupBy("db_name")
        .agg(
            fit_linear_regression("space_allocated", unix_date("snap_day")).alias(
                "line"
            ),
            F.max("snap_day").alias("last_day"),
        )
        .filter("line.points >= 2")
        .withColumn("months", explode(lit(list(months))))
        .select(
            "db_name",
            "months",
            col("line.points").alias("days_seen"),
            forecast_day.alias("forecast_day"),
            predict_linear("line", unix_date(forecast_day)).alias("forecast_bytes"),
        )
    )
    return _materialize_summary(forecast, files)


def database_pool_shares(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each database's space share and rank per pool in the latest run with file records."""
    db_totals = _materialize_summary(
        deduplicate_files(filter_latest_file_run(files, snapshots))
        .groupBy("group_number", _db_name_column())
        .agg(count("*").alias("files"), _total_space()),
        files,
    )
    pool_totals = db_totals.groupBy("group_number").agg(
        F.sum("space_allocated").alias("pool_space")
    )
    return (
        rank_descending(db_totals, "group_number", "space_allocated", "space_rank")
        .join(force_shuffle(pool_totals), "group_number")
        .select(
            *db_totals.columns,
            try_divide("space_allocated", "pool_space").alias("pool_share"),
            "space_rank",
        )
    )


def database_byte_days(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute time-weighted space per database and month for storage chargeback.

    Each daily file snapshot is valid until the day before the next. The last covers only one day.
    """
    validity_periods = file_days(files, snapshots).select(
        "snap_id",
        "snap_day",
        coalesce(date_sub("next_day", 1), "snap_day").alias("held_until"),
    )
    space_by_period = (
        deduplicate_files(join_daily_runs(files, validity_periods))
        .groupBy(_db_name_column(), "snap_day", "held_until")
        .agg(_total_space())
    )
    months = sequence(
        trunc("snap_day", "month"), "held_until", expr("INTERVAL 1 MONTH")
    )
    days_held = 1 + datediff(
        least("held_until", last_day("month_start")),
        greatest("snap_day", "month_start"),
    )
    byte_days = col("space_allocated").cast("decimal(19,0)") * days_held
    monthly_usage = (
        space_by_period.withColumn("month_start", explode(months))
        .groupBy("db_name", "month_start")
        .agg(
            F.sum(days_held).cast("int").alias("days_held"),
            F.sum(byte_days).cast("decimal(38,0)").alias("byte_days"),
            F.max("space_allocated").alias("peak_bytes"),
        )
    )
    return _materialize_summary(monthly_usage, files)


def shared_pool_groups(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Group pools connected by shared databases in the latest run with file records.

    Connected pools must be moved or serviced together. A component's ID is its lowest pool number.
    """
    pool_databases = stage(
        filter_latest_file_run(files, snapshots)
        .filter(col("group_number").isNotNull())
        .select(col("group_number").alias("node"), "db_name")
        .distinct()
    ).rows
    # Link each database's pools to its lowest-numbered pool to avoid generating all pairs.
    min_pools = (
        pool_databases.dropna().groupBy("db_name").agg(F.min("node").alias("home"))
    )
    edges = pool_databases.join(force_shuffle(min_pools), "db_name").select(
        "node", "home"
    )
    components = connected_components(edges.toDF("source", "target"))

    db_counts = min_pools.groupBy(col("home").alias("node")).agg(
        count("*").alias("databases")
    )
    pools = stage(
        pool_databases.select("node")
        .distinct()
        .join(db_counts, "node", "left")
        .join(components, "node", "left")
        .withColumn("leader", coalesce("leader", "node"))
    ).rows
    component_stats = pools.groupBy("leader").agg(
        F.min("node").alias("component_id"),
        count("*").alias("pool_count"),
        coalesce(F.sum("databases"), lit(0)).alias("database_count"),
    )
    return pools.join(force_shuffle(component_stats), "leader").select(
        col("node").alias("group_number"),
        "component_id",
        "pool_count",
        "database_count",
    )


def _materialize_summary(summary: DataFrame, files: DataFrame) -> DataFrame:
    """Materialize a summary of `files` in small tasks, since each sorts all the paths it reads."""
    with small_tasks(files.sparkSession, files.count()):
        return stage(summary).rows


def _daily_files(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    return deduplicate_files(
        join_daily_runs(files, latest_dated_run_per_day(snapshots))
    )


def _db_name_column() -> Column:
    return default_db_name().alias("db_name")


def _total_space() -> Column:
    return coalesce(F.sum("space_allocated"), lit(0)).alias("space_allocated")
