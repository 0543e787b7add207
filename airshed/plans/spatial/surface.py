"""PM2.5 interpolation on a regular grid using inverse-distance weighting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.geo import distance_km, radius_to_lat_delta, radius_to_lon_delta
from airshed.functions.numeric import clamp
from airshed.operators.metric_means import average_by_group
from airshed.plans.dashboard.maps import CELLS_PER_DEGREE
from airshed.schemas import PERIOD_KEY
from airshed.sources.tables import read_archive


def interpolate_surface(
    daily: DataFrame,
    radius_km: float = 2.0,
    min_distance_km: float = 0.05,
    nodes_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Compute the monthly mean of the stations around each grid node, weighted by inverse squared distance.

    Each station is exploded to the few nodes in range and then aggregated by node, which avoids a join.
    ``min_distance_km`` caps the weight so that a station located on a node does not dominate the mean.
    """
    stations = average_by_group(
        daily, [*PERIOD_KEY, "location", "lat", "lon"], "avg_pm2_5", "value"
    )
    weight = F.pow(F.greatest("distance_km", F.lit(min_distance_km)), -2)
    weighted_mean = F.sum(weight * F.col("value")) / F.sum(weight)
    return (
        _explode_nearby_grid_nodes(stations, radius_km, nodes_per_degree)
        .groupBy(*PERIOD_KEY, "node_row", "node_col")
        .agg(
            F.count("*").alias("n_stations"),
            clamp(weighted_mean, F.min("value"), F.max("value")).alias("pm2_5"),
        )
    )


def _explode_nearby_grid_nodes(
    stations: DataFrame, radius_km: float, nodes_per_degree: int
) -> DataFrame:
    lat = F.col("lat")
    lon = F.col("lon")
    antimeridian_index = 180 * nodes_per_degree
    south = F.ceil(
        F.greatest(lat - radius_to_lat_delta(radius_km), F.lit(-90.0))
        * nodes_per_degree
    ).cast("int")
    north = F.floor(
        F.least(lat + radius_to_lat_delta(radius_km), F.lit(90.0)) * nodes_per_degree
    ).cast("int")
    west = F.ceil((lon - F.col("reach")) * nodes_per_degree).cast("int")
    east = F.least(
        F.floor((lon + F.col("reach")) * nodes_per_degree).cast("int"),
        west + 2 * antimeridian_index - 1,
    )
    node_coords = (
        F.col("node_row") / nodes_per_degree,
        F.col("node_col") / nodes_per_degree,
    )
    return (
        stations.withColumn("reach", radius_to_lon_delta(lat, radius_km))
        .withColumn(
            "node_row", F.explode(F.when(south <= north, F.sequence(south, north)))
        )
        .withColumn("node_col", F.explode(F.when(west <= east, F.sequence(west, east))))
        .withColumn(
            "node_col",
            F.pmod(F.col("node_col") + antimeridian_index, 2 * antimeridian_index)
            - antimeridian_index,
        )
        .withColumn("distance_km", distance_km(lat, lon, *node_coords))
        .filter(F.col("distance_km") <= radius_km)
    )


def pollution_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly PM2.5 on a 1/64-degree grid from the stations within 2 km."""
    return interpolate_surface(read_archive(spark, data_dir))
