"""Spatial joins implemented as equi-joins on grid cells.

Search centres have ``lat`` and ``lon`` columns; candidate points have ``near_lat`` and ``near_lon``.
Callers pass distinct positions as centres to avoid repeating the search for co-located stations.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.geo import (
    Grid,
    distance_km,
    radius_to_lat_delta,
    radius_to_lon_delta,
)
from airshed.workspace import materialize

_INITIAL_RADIUS_METRES = 20
_RADIUS_GROWTH_FACTOR = 16


def explode_covering_cells(
    centres: DataFrame, grid: Grid, radius_km: float, output_col: str
) -> DataFrame:
    """Explode each centre into one row per grid cell that intersects the bounding box of its search radius."""
    lat = F.col("lat")
    lon = F.col("lon")
    band_size = F.col("_band_size")
    south = F.greatest(lat - radius_to_lat_delta(radius_km), F.lit(-90.0))
    north = F.least(lat + radius_to_lat_delta(radius_km), F.lit(90.0))
    west = grid.step(lon - F.col("_reach"), band_size)
    east = grid.step(lon + F.col("_reach"), band_size)
    return (
        centres.withColumn("_reach", radius_to_lon_delta(lat, radius_km))
        .withColumn("_band", F.explode(F.sequence(grid.band(south), grid.band(north))))
        .withColumn("_band_size", grid.band_size(F.col("_band")))
        .withColumn(
            "_step", F.explode(F.sequence(west, F.least(east, west + band_size - 1)))
        )
        .select(
            *centres.columns,
            grid.number(F.col("_band"), F.col("_step"), band_size).alias(output_col)
        )
    )


def join_within_radius(
    centres: DataFrame, points: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each centre to the points within ``radius_km``, adding ``distance_km``. ``on`` lists extra join keys."""
    grid = Grid(radius_km)
    return (
        explode_covering_cells(centres, grid, radius_km, "_cell")
        .join(
            points.withColumn("_cell", grid.cell("near_lat", "near_lon")),
            ["_cell", *on],
        )
        .drop("_cell")
        .filter(
            F.abs(F.col("near_lat") - F.col("lat")) <= radius_to_lat_delta(radius_km)
        )
        .withColumn("distance_km", distance_km("lat", "lon", "near_lat", "near_lon"))
        .filter(F.col("distance_km") <= radius_km)
    )


def join_nearest(
    centres: DataFrame, points: DataFrame, max_metres: int, on: Sequence[str] = ()
) -> DataFrame:
    """Join each centre to its nearest points within ``max_metres``, keeping all ties after rounding to metres.

    The search radius starts small and expands only for unmatched centres. Centres in dense areas
    match early, which avoids joining them to the many points within the full radius.
    """
    centre_keys = [*on, "lat", "lon"]
    distance_metres = F.floor(F.col("distance_km") * 1000 + 0.5)
    matches = []
    for radius in _search_radii(max_metres):
        if matches:
            matches[-1] = materialize(matches[-1], "nearest")
            centres = centres.join(
                matches[-1].select(*centre_keys), centre_keys, "left_anti"
            )
        matches.append(
            join_within_radius(centres, points, (radius + 1) / 1000, on)
            .filter(distance_metres <= radius)
            .withColumn(
                "_rank",
                F.rank().over(
                    Window.partitionBy(*centre_keys).orderBy(distance_metres)
                ),
            )
            .filter(F.col("_rank") == 1)
            .drop("_rank")
        )
    return reduce(DataFrame.unionByName, matches)


def _search_radii(max_metres: int) -> list[int]:
    radii = [min(_INITIAL_RADIUS_METRES, max_metres)]
    while radii[-1] < max_metres:
        radii.append(min(radii[-1] * _RADIUS_GROWTH_FACTOR, max_metres))
    return radii
