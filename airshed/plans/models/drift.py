"""Detect gradual sensitivity loss in PM sensors, such as that caused by a dirty lens or a worn fan.

Weather and smog affect all nearby stations, so they cancel out in the ratio of a station to the median of the stations
around its grid cell. The log ratio is regressed on annual seasonal terms (for location-specific seasonality) and a
piecewise linear trend that is flat until the drift onset. Candidate onsets are spaced four weeks apart, and the one
with the lowest RMSE is selected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.dates import DAYS_PER_YEAR, seasonal_features
from airshed.functions.geo import Grid
from airshed.functions.numeric import nan_to_null
from airshed.operators.joins import skew_join
from airshed.operators.least_squares import fit_least_squares
from airshed.operators.proximity import explode_covering_cells
from airshed.schemas import DAY_KEY
from airshed.sources.tables import read_archive
from airshed.workspace import materialize

_ONSET_STEP_DAYS = 28
_N_PARAMETERS = 5
_MIN_NOISE = 1e-6
# With these quantiles, percentile_approx returns both middle values when the count is even.
_MIDDLE_QUANTILES = (0.5, 0.500001)


@dataclass(frozen=True)
class DriftCriteria:
    """Thresholds for flagging drift. The defaults are set above real long-term changes in local air quality."""

    min_loss: float = 1 / 3
    min_annual_loss: float = 0.25
    min_score: float = 5.0
    min_drift_days: int = 120


def detect_drift(
    daily: DataFrame, criteria: DriftCriteria = DriftCriteria(), radius_km: float = 5.0
) -> DataFrame:
    """Return one row per location with its drift ``status`` and, if a model could be fitted, the fit statistics.

    The status is ``drifting``, ``steady``, or ``inconclusive`` if the loss is large enough but too brief or too
    uncertain. If there is no fit, it gives the reason: ``no_values``, ``no_neighbours`` or ``too_few_weeks``.

    ``drift_start`` is the estimated onset. ``annual_loss`` is the fraction of sensitivity lost per year since then,
    and ``sensitivity_loss`` is the cumulative loss at ``last_date``; negative values indicate a gain. ``score`` is the
    slope in standard errors, and ``n_weeks`` is the number of weeks with neighbouring stations to compare against.
    """
    station_days = daily.groupBy(*DAY_KEY).agg(
        F.avg(F.log(nan_to_null("avg_pm2_5"))).alias("log_value")
    )
    station_days = materialize(station_days, "station-days")
    location_levels = station_days.groupBy("location").agg(
        F.avg("log_value").alias("level")
    )
    weekly_ratios = _compute_weekly_ratios(
        skew_join(station_days, location_levels, ["location"]), radius_km
    )
    fits = _select_best_fits(_fit_onsets(weekly_ratios, criteria.min_drift_days))

    is_large_loss = (F.col("sensitivity_loss") >= criteria.min_loss) & (
        F.col("annual_loss") >= criteria.min_annual_loss
    )
    drift_days = F.datediff("last_date", "drift_start")
    is_conclusive = (F.col("score") >= criteria.min_score) & (
        drift_days >= criteria.min_drift_days
    )
    status = (
        F.when(F.col("level").isNull(), "no_values")
        .when(F.col("n_weeks") == 0, "no_neighbours")
        .when(F.col("score").isNull(), "too_few_weeks")
        .when(~is_large_loss, "steady")
        .when(is_conclusive, "drifting")
        .otherwise("inconclusive")
    )
    location_fits = location_levels.join(fits, "location", "left").fillna(
        {"n_weeks": 0}
    )
    return location_fits.select("location", status.alias("status"), *fits.columns[1:])


def _compute_weekly_ratios(station_days: DataFrame, radius_km: float) -> DataFrame:
    """Compute each location's weekly mean log ratio to the median of nearby stations.

    Each station is first normalized by its own level; otherwise the median would jump as neighbours start and stop
    reporting. The median uses a sketch that is merged before the shuffle, so the cost is linear in the station count.
    """
    grid = Grid(2 * radius_km)
    normalized = station_days.withColumn(
        "relative", F.col("log_value") - F.col("level")
    ).dropna(subset="relative")
    middle_values = F.percentile_approx("relative", list(_MIDDLE_QUANTILES))
    cell_medians = (
        explode_covering_cells(normalized, grid, radius_km, "cell")
        .groupBy("date", "cell")
        .agg(
            ((middle_values[0] + middle_values[1]) / 2).alias("reference"),
            F.count("*").alias("n_stations"),
            (F.min("location") < F.max("location")).alias("has_several"),
        )
        .filter("has_several")
    )
    # With only two stations the median is their midpoint, so double the difference.
    log_ratio = (F.col("relative") - F.col("reference")) * F.when(
        F.col("n_stations") == 2, 2
    ).otherwise(1)
    return (
        skew_join(
            normalized.withColumn("cell", grid.cell("lat", "lon")),
            cell_medians,
            ["date", "cell"],
        )
        .withColumn("day", F.unix_date("date"))
        .groupBy("location", F.floor(F.col("day") / 7).alias("week"))
        .agg(F.max("day").alias("day"), F.avg(log_ratio).alias("log_ratio"))
    )


def _fit_onsets(weekly_ratios: DataFrame, min_drift_days: int) -> DataFrame:
    """Fit one model per location and candidate onset. An onset on the last day is the no-drift baseline."""
    location_window = Window.partitionBy("location")
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    latest_onset = F.greatest(first_day, last_day - min_drift_days)
    onsets = F.array_union(
        F.sequence(first_day, latest_onset, F.lit(_ONSET_STEP_DAYS)), F.array(last_day)
    )
    seasonal_terms = seasonal_features(F.date_from_unix_date("day"))
    candidates = (
        weekly_ratios.withColumns(
            {
                "first_day": F.min("day").over(location_window),
                "last_day": F.max("day").over(location_window),
                **seasonal_terms,
            }
        )
        .withColumn("onset", F.explode(onsets))
        .withColumn(
            "years_adrift",
            F.greatest(F.col("day") - F.col("onset"), F.lit(0)) / DAYS_PER_YEAR,
        )
    )
    return fit_least_squares(
        candidates,
        target="log_ratio",
        predictors=[*seasonal_terms, "years_adrift"],
        keys=["location", "last_day", "onset"],
        optional=["years_adrift"],
    )


def _select_best_fits(fits: DataFrame) -> DataFrame:
    """Select each location's lowest-RMSE onset and score it against the baseline.

    The fit statistics are null unless there are more weeks than model parameters.
    """
    is_baseline = F.col("onset") == F.col("last_day")
    is_candidate = (
        ~is_baseline & F.col("rmse").isNotNull() & (F.col("n_rows") > _N_PARAMETERS)
    )
    best_fits = fits.groupBy("location", "last_day", "n_rows").agg(
        F.max(F.when(is_baseline, F.col("rmse"))).alias("baseline_rmse"),
        F.min(
            F.when(is_candidate, F.struct("rmse", "onset", "coef_years_adrift"))
        ).alias("best"),
    )
    slope = F.col("best.coef_years_adrift")
    rmse = F.col("best.rmse")
    scaled_mse_reduction = (F.col("n_rows") - _N_PARAMETERS) * (
        F.pow("baseline_rmse", 2) - F.pow(rmse, 2)
    )
    return best_fits.select(
        "location",
        F.date_from_unix_date("best.onset").alias("drift_start"),
        F.date_from_unix_date("last_day").alias("last_date"),
        (-F.expm1(slope)).alias("annual_loss"),
        (
            -F.expm1(slope * (F.col("last_day") - F.col("best.onset")) / DAYS_PER_YEAR)
        ).alias("sensitivity_loss"),
        (
            F.sqrt(F.abs(scaled_mse_reduction)) / F.greatest(rmse, F.lit(_MIN_NOISE))
        ).alias("score"),
        F.col("n_rows").alias("n_weeks"),
    )


def sensor_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's PM sensor drift relative to its neighbours, including onset and magnitude."""
    return detect_drift(read_archive(spark, data_dir))
