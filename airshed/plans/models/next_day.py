"""Next-day models: a PM2.5 forecast and the probability of exceeding the PM10 limit.

Both models are trained on samples before a split date and applied to samples on or after it. A sample is a location
and date with a daily mean for both that date (``actual``) and the day before (``previous``). Features use only the
calendar and the location's earlier days, never measurements from the target date.
"""

import logging
import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.dates import seasonal_features, is_weekend
from airshed.functions.numeric import clamp
from airshed.operators.metric_means import location_date_window, compute_metric_means
from airshed.schemas import PM10_DAILY_LIMIT, WEATHER_METRICS
from airshed.sources.tables import read_archive
from airshed.workspace import materialize

log = logging.getLogger(__name__)

DEFAULT_SPLIT_DATE = date(2023, 1, 1)

# Maximum deviation of each weather metric from the location's historical mean; larger values are sensor faults.
_MAX_ANOMALY = {"avg_temperature": 30.0, "avg_humidity": 50.0, "avg_pressure": 4_000.0}
# Upper bound of the measurement range of both PM channels, in micrograms per cubic metre.
_MAX_FORECAST = 2_000.0
_REG_PARAM = 1e-3


def build_next_day_features(daily: DataFrame, metric: str) -> DataFrame:
    """Build one metric's samples: ``location``, ``date``, ``previous``, ``actual`` and a ``features`` array."""

    def rolling_mean(value: Column, start_offset: int) -> Column:
        return F.avg(value).over(
            location_date_window().rangeBetween(start_offset, Window.currentRow)
        )

    def clamped_anomaly(name: str, limit: float) -> Column:
        historical_mean = rolling_mean(F.col(name), Window.unboundedPreceding)
        return clamp(
            F.coalesce(F.col(name) - historical_mean, F.lit(0.0)), -limit, limit
        )

    log_value = _log_transform(F.col(metric))
    target_date = F.date_add("date", 1)
    features = F.array(
        log_value,
        *(
            rolling_mean(log_value, start_offset)
            for start_offset in (-6, -29, Window.unboundedPreceding)
        ),
        *(clamped_anomaly(name, limit) for name, limit in _MAX_ANOMALY.items()),
        *seasonal_features(target_date).values(),
        *(is_weekend(day).cast("double") for day in (F.col("date"), target_date)),
    )
    return (
        compute_metric_means(daily, ["location", "date"], [metric, *WEATHER_METRICS])
        .filter(F.col(metric).isNotNull())
        .select(
            "location",
            target_date.alias("tomorrow"),
            F.col(metric).alias("previous"),
            F.max(metric)
            .over(location_date_window().rangeBetween(1, 1))
            .alias("actual"),
            features.alias("features"),
        )
        .withColumnRenamed("tomorrow", "date")
        .filter(F.col("actual").isNotNull())
    )


def forecast_next_day(
    daily: DataFrame, metric: str = "avg_pm2_5", split_date: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Return a ``forecast`` for each sample on or after ``split_date``, using linear regression on the log daily mean.

    Falls back to the previous day's value if the training set is empty or its label is constant.
    """
    train_df, test_df = _train_test_split(
        daily, metric, split_date, label=_log_transform(F.col("actual"))
    )
    forecast = F.col("previous")
    if _has_label_variation(train_df):
        model = LinearRegression(regParam=_REG_PARAM, solver="normal").fit(train_df)
        test_df = model.transform(test_df)
        # Inverting the log transform gives the median; add half the residual variance to estimate the mean.
        log_forecast = F.col("prediction") + model.summary.meanSquaredError / 2
        forecast = F.expm1(clamp(log_forecast, 0.0, math.log1p(_MAX_FORECAST)))
    return test_df.select(
        "location", "date", "previous", "actual", forecast.alias("forecast")
    )


def predict_exceedances(
    daily: DataFrame,
    limit: float = PM10_DAILY_LIMIT,
    split_date: date = DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Return the observed ``exceeded`` flag and predicted ``probability`` for PM10 samples on or after ``split_date``.

    Uses logistic regression. If the training set lacks either class, the odds fall back to
    ``(previous / limit) ** 3``.
    """
    exceeded = F.col("actual") > limit
    train_df, test_df = _train_test_split(
        daily, "avg_pm10", split_date, label=exceeded.cast("double")
    )
    probability = 1 - 1 / (1 + F.pow(F.greatest("previous", F.lit(0.0)) / limit, 3))
    if _has_label_variation(train_df):
        test_df = (
            LogisticRegression(regParam=_REG_PARAM, tol=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return test_df.select(
        "location", "date", exceeded.alias("exceeded"), probability.alias("probability")
    )


def _log_transform(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0.0)))


def _train_test_split(
    daily: DataFrame, metric: str, split_date: date, label: Column
) -> tuple[DataFrame, DataFrame]:
    samples = materialize(build_next_day_features(daily, metric), "cases")
    samples = samples.withColumns(
        {"features": array_to_vector(F.col("features")), "label": label}
    )
    return samples.filter(F.col("date") < split_date), samples.filter(
        F.col("date") >= split_date
    )


def _has_label_variation(samples: DataFrame) -> bool:
    n_samples, min_label, max_label = samples.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        log.warning(
            "no model fits %d training cases without two outcomes; the previous day is used instead",
            n_samples,
        )
    return min_label != max_label


def next_day_pm2_5_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each location's next-day PM2.5 from its recent pollution and weather, for 2023 and later."""
    return forecast_next_day(read_archive(spark, data_dir))


def exceedance_warning_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a location exceeds the daily PM10 limit the next day, for 2023 and later."""
    return predict_exceedances(read_archive(spark, data_dir))
