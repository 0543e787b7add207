"""Contiguous regions of locations with PM2.5 above the network average."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.numeric import nan_to_null
from airshed.operators.joins import skew_join
from airshed.operators.regions import assign_regions
from airshed.sources.tables import read_archive
from airshed.workspace import materialize


def find_hotspots(daily: DataFrame, link_km: float = 2.0) -> DataFrame:
    """Return locations whose mean PM2.5 exceeds the average of all location means, with their region and its size.

    A region is a connected component of these locations, where two are linked if their latest positions are at most
    ``link_km`` apart. The region ID is its smallest location ID.
    """
    latest_position = F.min(F.struct((-F.unix_date("date")).alias("age"), "lat", "lon"))
    locations = daily.groupBy("location").agg(
        F.avg(nan_to_null("avg_pm2_5")).alias("mean_pm2_5"),
        latest_position["lat"].alias("lat"),
        latest_position["lon"].alias("lon"),
    )
    locations = materialize(locations, "location-means")
    # If all means are equal, floating-point error can put their average slightly below them.
    network_mean = locations.agg(
        F.greatest(F.avg("mean_pm2_5"), F.min("mean_pm2_5"))
    ).scalar()
    hotspots = assign_regions(
        locations.filter(F.col("mean_pm2_5") > network_mean), link_km
    )
    regions = hotspots.groupBy("component").agg(
        F.min("location").alias("region"), F.count("*").alias("region_size")
    )
    return skew_join(hotspots, regions, ["component"]).select(
        "location", "mean_pm2_5", "region", "region_size"
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster polluted locations within 2 km of each other into regions for intervention."""
    return find_hotspots(read_archive(spark, data_dir))
