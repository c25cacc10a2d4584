"""Arithmetic and formatting for wall-clock (`timestamp_ntz`) timestamps.

Several Spark functions (`timestampdiff`, `date_trunc`, `date_format`) convert naive timestamps
through the session time zone, which shifts 02:30 to 03:30 when daylight saving time starts.
These helpers avoid that conversion, so results do not depend on the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    convert_timezone,
    date_from_unix_date,
    datediff,
    floor,
    last_day,
    lit,
    make_dt_interval,
    make_ym_interval,
    pmod,
    substring,
    unix_date,
    when,
)

from poolgauge.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# Matches the `yyyy-MM-dd HH:mm:ss` format. Does not check that the date exists.
TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_EPOCH = datetime(1970, 1, 1)
_FIRST_DAY_NUMBER = (date.min - _EPOCH.date()).days
_LAST_DAY_NUMBER = (date.max - _EPOCH.date()).days


def wall_clock_literal(dt: datetime) -> Column:
    """Create a `timestamp_ntz` literal from `dt`, dropping any time zone without conversion."""
    return lit(dt.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def to_calendar_date(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(to_calendar_date(end), to_calendar_date(start))


def timestamp_text(time: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return substring(as_column(time).cast("string"), 1, 19)


def day_text(time: ColumnOrName) -> Column:
    """Format a timestamp or date as `yyyy-MM-dd`."""
    return to_calendar_date(time).cast("string")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss`. Returns null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(rf"\A{TIME_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def to_utc(time: ColumnOrName, zone: str) -> Column:
    """Convert a wall-clock timestamp in `zone` to UTC.

    Timestamps in a DST gap or overlap use the offset in effect before the transition.
    """
    if zone == "UTC":
        return as_column(time)
    return convert_timezone(lit(zone), lit("UTC"), time)


def epoch_seconds(time: ColumnOrName, zone: str = "UTC") -> Column:
    """Convert a wall-clock timestamp in `zone` to whole seconds since the Unix epoch."""
    # Measure from year 1 so the cast also floors fractional seconds for timestamps before 1970.
    since_year_one = (to_utc(time, zone) - wall_clock_literal(datetime.min)).cast(
        "long"
    )
    return since_year_one + _FIRST_DAY_NUMBER * SECONDS_PER_DAY


def epoch_from_parts(time: ColumnOrName, zone: str = "UTC") -> Column:
    """Compute epoch seconds by combining the local date with the UTC time of day.

    Matches `epoch_seconds` unless the local and UTC dates differ, in which case it is off by one
    day. Use it only for compatibility with series that were keyed this way.
    """
    midnight = unix_date(to_calendar_date(time)).cast("long") * SECONDS_PER_DAY
    return midnight + pmod(epoch_seconds(time, zone), lit(SECONDS_PER_DAY))


def truncate_to_seconds(time: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return wall_clock_literal(_EPOCH) + epoch_seconds(time).cast("interval second")


def add_months_to_date(day: ColumnOrName, months: Column | int) -> Column:
    """Add months to a date, preserving end-of-month and clamping days that overflow the month."""
    day = as_column(day)
    shifted = add_months(day, months)
    return when(day == last_day(day), last_day(shifted)).otherwise(shifted)


def add_months_sticky(time: ColumnOrName, months: Column | int) -> Column:
    """Add months to a timestamp using `add_months_to_date`, preserving the time of day."""
    day = to_calendar_date(time)
    return as_column(time) + make_dt_interval(
        datediff(add_months_to_date(day, months), day)
    )


def add_years(time: ColumnOrName, years: int = 1) -> Column:
    """Add years to a timestamp. February 29 is clamped to February 28 in non-leap years."""
    return as_column(time) + make_ym_interval(lit(years))


def add_fractional_days(day: ColumnOrName, days: ColumnOrName) -> Column:
    """Add fractional `days`, rounded to seconds, to midnight on `day` and return the date.

    `days` may be negative. Returns null if the result is outside the years 1 to 9999.
    """
    seconds = F.round(as_column(days).cast("double") * SECONDS_PER_DAY)
    epoch_day = unix_date(day) + seconds / SECONDS_PER_DAY
    in_range = (epoch_day >= _FIRST_DAY_NUMBER) & (epoch_day < _LAST_DAY_NUMBER + 1)
    return when(in_range, date_from_unix_date(floor(epoch_day).cast("int")))
