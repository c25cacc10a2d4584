"""Validate and deduplicate an at-least-once feed of pool readings with late or corrected data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from poolgauge.operators.skew import first_per_key
from poolgauge.schemas import READING_KEY

# Columns that sort messages by arrival.
ARRIVAL_ORDER = ("arrived_at", "feed_id")

_HAS_REQUIRED_KEYS = (
    "snap_id IS NOT NULL AND snap_timestamp IS NOT NULL AND group_number IS NOT NULL"
)


def filter_valid_messages(feed: DataFrame) -> DataFrame:
    """Return messages with a non-null run ID, timestamp and pool number."""
    return feed.filter(_HAS_REQUIRED_KEYS)


def filter_invalid_messages(feed: DataFrame) -> DataFrame:
    """Return messages that lack a required key and must be quarantined instead of loaded."""
    return feed.filter(f"NOT ({_HAS_REQUIRED_KEYS})")


def deduplicate_by_first_arrival(
    feed: DataFrame, key: Sequence[str] = READING_KEY
) -> DataFrame:
    """Return the earliest message per key, ignoring redeliveries and corrections."""
    return first_per_key(feed, key, *map(asc, ARRIVAL_ORDER))


def newest_readings(feed: DataFrame, key: Sequence[str] = READING_KEY) -> DataFrame:
    """Return the latest message of each key's highest run.

    Corrections replace earlier messages, while late messages from older runs are ignored.
    """
    return first_per_key(feed, key, *map(desc, ("snap_id", *ARRIVAL_ORDER)))
