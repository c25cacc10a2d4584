"""Queries that load the table of legacy report lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from poolgauge.jobs import loads
from poolgauge.plans.inputs import read_history
from poolgauge.schemas import POOL_HISTORY, REPORT_LINES
from poolgauge.sources.outputs import Table
from poolgauge.sources.scratch import create_scratch_folder
from poolgauge.sources.tables import Tables


def backfill_history_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the denormalized pool history from legacy reports without overwriting any rows."""
    table = Table(
        spark, create_scratch_folder(spark, "backfill"), loads.POOL_HISTORY_WITH_ORIGIN
    )
    loads.backfill(
        Tables(spark, data_dir).report_lines, table, read_history(spark, data_dir)
    )
    return table.read()
