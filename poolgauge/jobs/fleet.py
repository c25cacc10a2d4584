"""Multi-site pool history, where pool names need not be unique across sites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from poolgauge.jobs.collect import InvalidSourcesError
from poolgauge.operators.forecast import HORIZON_MONTHS, fill_date, horizon_forecast
from poolgauge.operators.quality import find_key_violations
from poolgauge.schemas import (
    LONG,
    POOL_SIZE_FIELDS,
    STRING,
    TIMESTAMP_NTZ,
    conform_to_schema,
    build_schema,
)
from poolgauge.sources.outputs import Table
from poolgauge.sources.scratch import stage


class FleetHistory:
    """Pool readings whose composite series key is the string columns in `site` and `pool`.

    Snapshot IDs are assigned per site, so every reading includes its `snap_id` and timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        site: Sequence[str] = ("site",),
        pool: Sequence[str] = ("pool",),
    ):
        self.site = list(site)
        self.series = [*site, *pool]
        key_fields = dict.fromkeys(self.series, STRING)
        schema = build_schema(
            **key_fields, snap_id=LONG, snap_timestamp=TIMESTAMP_NTZ, **POOL_SIZE_FIELDS
        )
        self.table = Table(spark, path, schema)

    def record(self, readings: DataFrame) -> None:
        """Atomically append readings, skipping runs already stored for their site.

        Pool names must be unique within each site and run.
        """
        with stage(conform_to_schema(readings, self.table.schema)) as staged_df:
            if violation := find_key_violations(
                staged_df, [*self.series, "snap_id"]
            ).first():
                raise InvalidSourcesError(
                    f"a pool must be named once per site and run: {violation}"
                )
            existing_runs = self.table.read().select(*self.site, "snap_id").distinct()
            self.table.append(
                staged_df.join(existing_runs, existing_runs.columns, "left_anti")
            )

    def forecast(self, months: Sequence[int] = HORIZON_MONTHS) -> DataFrame:
        """Return each series' projections and fill date, using per-site start and end times."""
        readings = self.table.read()
        projections = horizon_forecast(readings, months=months, series=self.series)
        fill_dates = fill_date(readings, series=self.series, ends_per=self.site)
        fill_dates = fill_dates.select(*self.series, "filled_date").distinct()
        return projections.drop("target_epoch").join(fill_dates, self.series, "left")
