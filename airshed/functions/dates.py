"""Date formatting and wall-clock arithmetic, independent of the session time zone."""

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.numeric import as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365.25

_EPOCH = datetime(1970, 1, 1)
_SATURDAY = 5


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_seconds(timestamp: Column | str) -> Column:
    """Return whole wall-clock seconds since the epoch. Unlike ``unix_timestamp``, this ignores daylight saving."""
    return (as_column(timestamp) - timestamp_ntz_lit(_EPOCH)).cast("bigint")


def from_seconds(seconds: Column | str) -> Column:
    """Convert wall-clock seconds since the epoch to a timestamp; the inverse of ``to_seconds``."""
    return timestamp_ntz_lit(_EPOCH) + as_column(seconds).cast("interval second")


def year_month_columns(date_col: Column | str) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a date or timestamp, for use with ``withColumns``."""
    return {"year": F.year(date_col), "month": F.month(date_col)}


def format_year_month(
    year: Column | str = "year", month: Column | str = "month"
) -> Column:
    """Format a year and month as ``yyyy-MM``, returning null if the month is null."""
    return F.when(
        as_column(month).isNotNull(), F.format_string("%04d-%02d", year, month)
    )


def month_name(month: Column | str) -> Column:
    """Return the three-letter English abbreviation for a month number."""
    return F.monthname(F.make_date(F.lit(2000), month, F.lit(1)))


def is_weekend(date_col: Column | str) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(date_col) >= _SATURDAY


def seasonal_features(date_col: Column | str) -> dict[str, Column]:
    """Encode the time of year as sine and cosine features so that a linear model can capture seasonality."""
    angle = F.unix_date(date_col) * (2 * math.pi / DAYS_PER_YEAR)
    return {"season_sin": F.sin(angle), "season_cos": F.cos(angle)}
