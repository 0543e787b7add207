"""Daily station means, grouped into sites for comparisons between different locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.joins import skew_join
from airshed.operators.metric_means import average_by_group
from airshed.schemas import DAY_KEY

# Stations at the same position share a site. A location with several positions on one day gets separate sites, with
# its ID in ``excluded`` to prevent self-comparison. ``excluded`` has no meaning when ``is_shared`` is true.
SITE_KEY = ("lat", "lon", "is_shared", "excluded")


def aggregate_station_days(daily: DataFrame) -> DataFrame:
    """Return the mean ``pm2_5`` and site key for each location, position and date with PM2.5 data."""
    stations = average_by_group(daily, DAY_KEY, "avg_pm2_5", "pm2_5")
    multi_position_days = (
        stations.groupBy("location", "date")
        .agg(F.count("pm2_5").alias("n_positions"))
        .filter("n_positions > 1")
    )
    is_shared = F.col("n_positions").isNull()
    return skew_join(
        stations, multi_position_days, ["location", "date"], "left"
    ).select(
        *stations.columns,
        is_shared.alias("is_shared"),
        F.when(is_shared, 0).otherwise(F.col("location")).alias("excluded"),
    )
