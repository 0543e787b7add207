"""Linear regressions of daily PM2.5 on weather, network-wide and per location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.dates import DAYS_PER_YEAR
from airshed.functions.numeric import has_multiple_values
from airshed.operators.least_squares import fit_least_squares
from airshed.schemas import WEATHER
from airshed.sources.tables import read_archive


def regress_on_weather(daily: DataFrame) -> DataFrame:
    """Return one row with the least-squares fit of PM2.5 on unscaled temperature, humidity and pressure."""
    return fit_least_squares(_select_complete_rows(daily), "pm2_5", WEATHER.measures)


def fit_trends_by_location(daily: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit each location's annual PM2.5 trend, with and without controlling for weather.

    A weather metric that is constant at a location (e.g. a saturated humidity sensor) is dropped from its fit.
    """
    fits = fit_least_squares(
        _select_complete_rows(daily).withColumn(
            "years", F.unix_date("date") / DAYS_PER_YEAR
        ),
        target="pm2_5",
        predictors=[*WEATHER.measures, "years"],
        keys=["location"],
        optional=WEATHER.measures,
        aggregates=[
            F.when(has_multiple_values("date"), F.regr_slope("pm2_5", "years")).alias(
                "plain_trend"
            )
        ],
    )
    return fits.filter(F.col("n_rows") >= min_rows).select(
        "location", "n_rows", "plain_trend", F.col("coef_years").alias("adjusted_trend")
    )


def _select_complete_rows(daily: DataFrame) -> DataFrame:
    measures = ["pm2_5", *WEATHER.measures]
    return daily.select(
        "location", "date", *(F.col(f"avg_{m}").alias(m) for m in measures)
    ).dropna(subset=measures)


def pm2_5_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily PM2.5 on temperature, humidity and pressure."""
    return regress_on_weather(read_archive(spark, data_dir))


def weather_adjusted_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's PM2.5 trend, controlling for weather."""
    return fit_trends_by_location(read_archive(spark, data_dir))
