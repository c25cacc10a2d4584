"""Queries that write an export to the given path or a scratch directory and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolgauge.functions.sizes import space_used
from poolgauge.operators.forecast import one_year_forecast
from poolgauge.plans.inputs import read_files_and_snapshots, read_pools_and_snapshots
from poolgauge.sources.scratch import create_scratch_folder
from poolgauge.sources.tables import Tables
