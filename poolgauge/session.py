"""Helpers for creating a SparkSession and running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # The jobs rely on adaptive query execution to handle skewed joins and to size output files.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # History tables compress very well, so their on-disk size underestimates their broadcast size.
    "spark.sql.sources.fileCompressionFactor": "5",
    "spark.ui.enabled": "false",
}


def start_session(
    app_name: str = "poolgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by `settings`."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
