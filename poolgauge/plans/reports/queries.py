"""Queries on the state of pools and files at each day's last snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from poolgauge.plans.inputs import read_files_and_snapshots, read_pools_and_snapshots
from poolgauge.sources.tables import Tables
