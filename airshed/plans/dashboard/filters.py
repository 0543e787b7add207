"""Dashboard filter options and selection state."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.errors import InvalidRequestError
from airshed.functions.dates import format_year_month
from airshed.schemas import METRICS, PERIOD_KEY
from airshed.sources.tables import read_archive

DEFAULT_WINDOW_DAYS = 60
MAX_WINDOW_DAYS = 365


@dataclass(frozen=True)
class Selection:
    """Selected filter values. ``None`` means the first available option; ``days=0`` disables the trend window."""

    year: int | None = None
    month: int | None = None
    locations: tuple[int, ...] | None = None
    metric: str = METRICS[0]
    days: int = DEFAULT_WINDOW_DAYS

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise InvalidRequestError(
                f"unknown metric {self.metric!r}; choose one of {', '.join(METRICS)}"
            )
        if not 0 <= self.days <= MAX_WINDOW_DAYS:
            raise InvalidRequestError(
                f"days must be from 0 to {MAX_WINDOW_DAYS}, not {self.days}"
            )
        if self.month is not None and not 1 <= self.month <= 12:
            raise InvalidRequestError(f"month must be from 1 to 12, not {self.month}")

    def period_rows(self, daily: DataFrame) -> DataFrame:
        """Filter to the selected year and month, across all locations."""
        for column, value in (("year", self.year), ("month", self.month)):
            if value is not None:
                daily = daily.filter(F.col(column) == value)
        return daily

    def completed(self, daily: DataFrame) -> "Selection":
        """Return a copy with unset fields defaulted to the earliest matching period and its lowest location ID."""
        defaults = (
            self.period_rows(daily)
            .agg(F.min(F.struct(*PERIOD_KEY, "location")))
            .first()[0]
        )
        if defaults is None:
            return replace(self, locations=self.locations or ())
        locations = (defaults.location,) if self.locations is None else self.locations
        return replace(
            self, year=defaults.year, month=defaults.month, locations=locations
        )


def get_period_options(daily: DataFrame) -> DataFrame:
    """Return each period that has data, with its label and 1-based positions in the year and month filters."""
    months_by_year = daily.groupBy("year").agg(
        F.sort_array(F.collect_set("month")).alias("months")
    )
    calendar = months_by_year.agg(
        F.sort_array(F.collect_list(F.struct("year", "months"))).alias("years")
    )
    return (
        calendar.select(F.posexplode("years").alias("year_index", "entry"))
        .select(
            "year_index",
            "entry.year",
            F.posexplode("entry.months").alias("month_index", "month"),
        )
        .select(
            *PERIOD_KEY,
            format_year_month().alias("label"),
            (F.col("year_index") + 1).alias("year_position"),
            (F.col("month_index") + 1).alias("month_position"),
        )
    )


def get_location_options(daily: DataFrame) -> DataFrame:
    """Return the locations per period, flagging each period's default and the dashboard's initial selection."""
    options = daily.select(*PERIOD_KEY, "location").distinct()
    defaults = daily.groupBy(*PERIOD_KEY).agg(
        F.min("location").alias("default_location")
    )
    first_period = defaults.agg(F.min(F.struct(*PERIOD_KEY))).scalar()
    is_default = F.col("location") == F.col("default_location")
    # Safe to broadcast: one row per calendar month.
    return options.join(F.broadcast(defaults), list(PERIOD_KEY)).select(
        *PERIOD_KEY,
        "location",
        is_default.alias("is_default"),
        (is_default & (F.struct(*PERIOD_KEY) == first_period)).alias("is_opening"),
    )


def available_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years and months available in the dashboard filters."""
    return get_period_options(read_archive(spark, data_dir))


def period_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable locations for each year and month, flagging the default."""
    return get_location_options(read_archive(spark, data_dir))
