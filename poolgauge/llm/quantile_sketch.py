"""Mergeable quantile sketches stored as DataFrame rows, with one count per logarithmic bucket.

Implements DDSketch (Masson, Rim and Lee, 2019). Sketches merge by adding counts, so merge order
does not matter, and sketches of different crawls can be stored and combined. Values up to a
billion need fewer than 1,500 buckets, regardless of the row count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ERROR = 0.01

# Smaller values, including zero, are clamped to this value.
MIN_VALUE = 1e-4

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of `value` for each group of `keys`, as a `count` per `bucket`."""
    bucket = ceil(log(greatest(value, lit(MIN_VALUE))) / math.log(_GAMMA))
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sketches that have the same `keys`."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's `keys`, total `count` and a quantile column per `probabilities` entry."""
    window = Window.partitionBy(*keys)
    cumulative_share = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)

    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(when(col("share") >= probability, col("bucket")))
        return F.pow(lit(_GAMMA), bucket) * (1 - RELATIVE_ERROR)

    estimates = (
        estimate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    cumulative_df = sketches.withColumn("share", cumulative_share)
    return cumulative_df.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
