"""Detect whether a DataFrame needs a shuffle before it is written partitioned by run or day."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    lit,
    size,
    spark_partition_id,
)

# Rows per Parquet page. Readers filtering on other keys can skip a full page wherever it is stored.
_ROWS_PER_CHUNK = 20_000


class Layout(NamedTuple):
    """Key distribution across Spark partitions. `pieces` counts distinct (key, partition) pairs."""

    rows: int
    keys: int
    pieces: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Layout":
        """Compute the layout of `df`, reading only the `key` column."""
        counts_df = df.groupBy(key, spark_partition_id()).count()
        total_rows = coalesce(F.sum("count"), lit(0))
        return cls(
            *counts_df.agg(total_rows, size(collect_set(key)), count("*")).first()
        )

    @property
    def scattered(self) -> bool:
        """Whether keys are fragmented across so many partitions that a shuffle is needed."""
        return self.pieces > 2 * self.keys + self.rows // _ROWS_PER_CHUNK
