"""Exact empirical variogram of daily PM2.5, computed without a row per station pair.

The distance between two sites is constant over a month, and the squared differences between their stations can be
derived from each site's daily count, mean and variance. Each site-month is therefore three short vectors. Sites are
grouped into bounded-size tiles, and each pair of tiles in range is reduced to per-band totals by matrix multiplication.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.dates import year_month_columns
from airshed.functions.geo import EARTH_RADIUS_KM, Grid
from airshed.operators.batches import map_batches
from airshed.operators.joins import skew_join
from airshed.operators.proximity import explode_covering_cells
from airshed.plans.spatial.stations import SITE_KEY, aggregate_station_days
from airshed.schemas import PERIOD_KEY
from airshed.sources.tables import read_archive
from airshed.workspace import materialize

SITES_PER_TILE = 500

_MAX_DAYS_PER_MONTH = 31
_BAND_TOTALS_SCHEMA = (
    "year int, month int, band int, n_pairs bigint, metres double, squares double"
)


def compute_variogram(
    daily: DataFrame, band_metres: int = 500, n_bands: int = 20
) -> DataFrame:
    """Compute the semivariance per month and distance band, over same-day pairs of different locations."""
    tiles = _split_into_tiles(_collect_site_months(daily), n_bands * band_metres / 1000)
    right_tiles = tiles.select(*PERIOD_KEY, "cell", "tile", "sites").toDF(
        *PERIOD_KEY, "other_cell", "other_tile", "other_sites"
    )
    left_key = F.struct("cell", "tile")
    right_key = F.struct(
        F.col("other_cell").alias("cell"), F.col("other_tile").alias("tile")
    )
    tile_pairs = (
        tiles.withColumn("other_cell", F.explode("cells_in_reach"))
        .filter(F.col("cell") <= F.col("other_cell"))
        .join(right_tiles.hint("merge"), [*PERIOD_KEY, "other_cell"])
        .filter(left_key <= right_key)
    )
    kernel = partial(_compute_batch_totals, band_metres, n_bands)
    return (
        map_batches(
            tile_pairs,
            kernel,
            [*PERIOD_KEY, left_key == right_key, "sites", "other_sites"],
            _BAND_TOTALS_SCHEMA,
        )
        .filter(F.col("n_pairs") > 0)
        .groupBy(*PERIOD_KEY, (F.col("band") * band_metres).alias("distance_from"))
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            (F.sum("metres") / F.sum("n_pairs")).alias("mean_distance"),
            (F.sum("squares") / F.sum("n_pairs") / 2).alias("semivariance"),
        )
    )


def _collect_site_months(daily: DataFrame) -> DataFrame:
    stats = (
        F.count("*").alias("n"),
        F.avg("pm2_5").alias("mean"),
        F.var_pop("pm2_5").alias("variance"),
    )
    site_days = (
        aggregate_station_days(daily)
        .groupBy("date", *SITE_KEY)
        .agg(*stats)
        .withColumns(year_month_columns("date"))
    )
    day_stats = F.struct(
        (F.dayofmonth("date") - 1).alias("day"), "n", "mean", "variance"
    )
    return site_days.groupBy(*PERIOD_KEY, *SITE_KEY).agg(
        F.collect_list(day_stats).alias("days")
    )


def _split_into_tiles(sites: DataFrame, radius_km: float) -> DataFrame:
    """Hash-partition each grid cell's sites into tiles, using more tiles for denser cells."""
    grid = Grid(2 * radius_km)
    cell_key = [*PERIOD_KEY, "cell"]
    sites = materialize(
        sites.withColumn("cell", grid.cell("lat", "lon")), "site-months"
    )
    tile_counts = sites.groupBy(*cell_key).agg(
        F.ceil(F.count("*") / SITES_PER_TILE).alias("n_tiles")
    )
    sites = skew_join(sites, tile_counts, cell_key).withColumn(
        "tile", F.pmod(F.xxhash64(*SITE_KEY), "n_tiles")
    )
    covering_cells = explode_covering_cells(
        sites.drop("days"), grid, radius_km, "other_cell"
    ).groupBy(*cell_key, "tile")
    tiles = sites.groupBy(*cell_key, "tile").agg(
        F.sort_array(F.collect_list(F.struct(*SITE_KEY, "days"))).alias("sites")
    )
    covering_cells = covering_cells.agg(
        F.collect_set("other_cell").alias("cells_in_reach")
    )
    return materialize(tiles.join(covering_cells, [*cell_key, "tile"]), "tiles")


class _Tile:
    """A tile's sites as column arrays, with daily ``n``, ``mean`` and ``variance`` as site-by-day matrices."""

    def __init__(self, sites: pa.StructArray):
        *columns, days = sites.flatten()
        lat, lon, self.is_shared, self.excluded = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        self.lat = np.radians(lat)
        self.lon = np.radians(lon)
        day_indices, *stats = (column.to_numpy() for column in days.flatten().flatten())
        matrices = np.zeros((len(stats), len(sites), _MAX_DAYS_PER_MONTH))
        matrices[
            :, np.repeat(np.arange(len(sites)), days.value_lengths()), day_indices
        ] = stats
        self.n, self.mean, self.variance = matrices

    def moments_about(self, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sums of deviations and squared deviations from each day's ``centre``, per site and day."""
        offsets = self.mean - centre
        return self.n * offsets, self.n * (offsets**2 + self.variance)


def _compute_batch_totals(
    band_metres: int,
    n_bands: int,
    years: pa.Array,
    months: pa.Array,
    *meetings: pa.Array,
) -> dict:
    totals = [
        _compute_band_totals(
            _Tile(left.values),
            _Tile(right.values),
            is_same_tile.as_py(),
            band_metres,
            n_bands,
        )
        for is_same_tile, left, right in zip(*meetings, strict=True)
    ]
    n_pairs, metres, squared_diffs = np.hstack(totals)
    period = {
        "year": np.repeat(years.to_numpy(), n_bands),
        "month": np.repeat(months.to_numpy(), n_bands),
    }
    bands = np.tile(np.arange(n_bands), len(totals))
    return period | {
        "band": bands,
        "n_pairs": np.rint(n_pairs),
        "metres": metres,
        "squares": squared_diffs,
    }


def _compute_band_totals(
    left: _Tile, right: _Tile, is_same_tile: bool, band_metres: int, n_bands: int
) -> np.ndarray:
    """Return the pair count, sum of distances and sum of squared differences for each band."""
    # Centre on the daily mean to avoid catastrophic cancellation when values are large relative to their differences.
    centre = (left.n * left.mean).sum(axis=0) / np.maximum(left.n.sum(axis=0), 1)
    (left_sums, left_squares), (right_sums, right_squares) = left.moments_about(
        centre
    ), right.moments_about(centre)
    n_pairs = left.n @ right.n.T
    squared_diffs = np.maximum(
        left_squares @ right.n.T
        + left.n @ right_squares.T
        - 2 * left_sums @ right_sums.T,
        0,
    )
    if is_same_tile:
        # Remove self-pairs and correct for counting each pair in both orders.
        n_pairs, squared_diffs = (
            n_pairs - np.diag(left.n.sum(axis=1))
        ) / 2, squared_diffs / 2

    sin_half_dlat, sin_half_dlon = (
        np.sin(np.subtract.outer(a, b) / 2)
        for a, b in ((left.lat, right.lat), (left.lon, right.lon))
    )
    haversine = (
        sin_half_dlat**2
        + np.outer(np.cos(left.lat), np.cos(right.lat)) * sin_half_dlon**2
    )
    metres = np.floor(
        2_000 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1))) + 0.5
    )
    same_location = np.outer(~left.is_shared, ~right.is_shared) & np.equal.outer(
        left.excluded, right.excluded
    )
    is_valid = (metres < n_bands * band_metres) & (n_pairs > 0) & ~same_location
    bands = (metres[is_valid] // band_metres).astype(int)
    return np.array(
        [
            np.bincount(bands, total[is_valid], n_bands)
            for total in (n_pairs, n_pairs * metres, squared_diffs)
        ]
    )


def pm2_5_variogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variogram of daily PM2.5 up to 10 km to assess the spatial representativeness of a sensor."""
    return compute_variogram(read_archive(spark, data_dir))
