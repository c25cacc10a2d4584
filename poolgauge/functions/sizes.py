"""Expressions for used space, available space and other size calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, format_number, lit, when

from poolgauge.functions import ColumnOrName, as_column

BYTES_PER_MB = 1_048_576


def space_used(
    total: ColumnOrName = "total_mb", usable: ColumnOrName = "usable_file_mb"
) -> Column:
    """Return the space unavailable to new files: existing files, replicas and reserved space."""
    return as_column(total) - as_column(usable)


def space_available(total: ColumnOrName, used: ColumnOrName) -> Column:
    """Return the remaining capacity, which is negative if usage exceeds the pool size."""
    return as_column(total) - as_column(used)


def is_online(total: ColumnOrName = "total_mb") -> Column:
    """Check whether a pool is mounted. Offline pools report a size of zero."""
    return as_column(total) > 0


def is_low_on_space(
    total: ColumnOrName = "total_mb", usable: ColumnOrName = "usable_file_mb"
) -> Column:
    """Check whether a pool is online with strictly less than 10% of its capacity available."""
    # Integer division keeps the threshold exact and cannot overflow.
    low_space_threshold = call_function("div", as_column(total) - 1, lit(10))
    return is_online(total) & (as_column(usable) <= low_space_threshold)


def truncate_number(value: ColumnOrName) -> Column:
    """Truncate a number toward zero. Returns null if it overflows a bigint.

    Rounds to six decimal places first so floating-point error does not turn 1900 into 1899.
    """
    return F.round(value, 6).try_cast("long")


def zero_if_below(value: Column, threshold: float) -> Column:
    """Return zero if the absolute value is below `threshold`, to suppress rounding error."""
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def format_size(size: ColumnOrName) -> Column:
    """Format a size as an integer with commas as thousands separators, regardless of locale."""
    return format_number(size, 0)
