"""Compare each station's daily PM2.5 with the exact median of its neighbours, without a row per station pair.

Stations in range of a grid cell are collected into bounded-size arrays (chunks). Each site-day filters a chunk by
distance and selects median candidates by rank; each station's own value is excluded afterwards. A typical
neighbourhood fits in one chunk. A dense one is split into chunks by value and takes two passes: count the neighbours
in each chunk, then read the chunks containing the median ranks. The filtered neighbour arrays are never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.geo import Grid, to_unit_vector, is_within_radius
from airshed.operators.joins import skew_join
from airshed.operators.ordering import with_running_total
from airshed.operators.proximity import explode_covering_cells
from airshed.operators.skew import route_by_group_size
from airshed.plans.spatial.stations import SITE_KEY, aggregate_station_days
from airshed.schemas import DAY_KEY
from airshed.sources.tables import read_archive
from airshed.workspace import materialize

NEIGHBOUR_RADIUS_KM = 3.0
PACK_SIZE = 2_000

_CELL_DAY_KEY = ("date", "cell")
_SITE_DAY_KEY = ("date", *SITE_KEY)
# Values needed from the lower median up: two for an even count, plus one in case the station's own value is included.
_N_MEDIAN_CANDIDATES = 3


def compare_with_neighbours(
    daily: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return station-days with other locations within ``radius_km``, and their deviation from the neighbour median."""
    grid = Grid(2 * radius_km)
    stations = materialize(
        aggregate_station_days(daily).withColumn("home", grid.cell("lat", "lon")),
        "station-days",
    )
    candidates = route_by_group_size(
        explode_covering_cells(stations, grid, radius_km, "cell"),
        _CELL_DAY_KEY,
        lambda cell_stations: _median_candidates_single_chunk(cell_stations, radius_km),
        lambda cell_stations: _median_candidates_multi_chunk(cell_stations, radius_km),
        PACK_SIZE,
    )

    def get_candidate(offset: int) -> Column:
        """Return the median candidate at ``offset``, skipping the station's own value if it was included."""
        needs_shift = F.col("is_shared") & (F.get("middles", offset) >= F.col("pm2_5"))
        return F.get("middles", offset + needs_shift.cast("int"))

    median = F.when(F.col("n_neighbours") % 2 == 1, get_candidate(0)).otherwise(
        (get_candidate(0) + get_candidate(1)) / 2
    )
    return (
        skew_join(stations, candidates.filter(F.col("n_neighbours") > 0), _SITE_DAY_KEY)
        .select(*DAY_KEY, "pm2_5", "n_neighbours", median.alias("neighbour_median"))
        .withColumn("deviation", F.col("pm2_5") - F.col("neighbour_median"))
    )


def _median_candidates_single_chunk(
    cell_stations: DataFrame, radius_km: float
) -> DataFrame:
    neighbours = _with_neighbour_values(
        skew_join(
            _select_site_days(cell_stations),
            _collect_station_chunks(cell_stations, _CELL_DAY_KEY),
            _CELL_DAY_KEY,
        ),
        radius_km,
    )
    neighbours = neighbours.withColumn(
        "n_neighbours", F.size("values") - F.col("is_shared").cast("bigint")
    )
    candidates = F.slice(
        F.sort_array("values"), _lower_median_index() + 1, _N_MEDIAN_CANDIDATES
    )
    return neighbours.select(
        *_SITE_DAY_KEY, "n_neighbours", candidates.alias("middles")
    )


def _median_candidates_multi_chunk(
    cell_stations: DataFrame, radius_km: float
) -> DataFrame:
    ranked = with_running_total(
        cell_stations,
        _CELL_DAY_KEY,
        ["pm2_5", "location", "lat", "lon"],
        F.lit(1),
        "rank",
    )
    chunk_key = (*_CELL_DAY_KEY, "pack")
    chunks = materialize(
        _collect_station_chunks(
            ranked.withColumn("pack", F.ceil(F.col("rank") / PACK_SIZE)), chunk_key
        ),
        "packs",
    )
    site_days = _select_site_days(cell_stations)

    chunk_window = Window.partitionBy(*_SITE_DAY_KEY).orderBy("pack")
    n_in_range = F.sum("n").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    median_chunks = (
        _with_neighbour_values(skew_join(site_days, chunks, _CELL_DAY_KEY), radius_km)
        .select(*site_days.columns, "pack", F.size("values").alias("n"))
        .filter(F.col("n") > 0)
        .withColumn("n_neighbours", n_in_range - F.col("is_shared").cast("bigint"))
        .withColumn(
            "index",
            (_lower_median_index() - F.sum("n").over(chunk_window) + F.col("n")).cast(
                "int"
            ),
        )
        .filter(F.col("index").between(1 - _N_MEDIAN_CANDIDATES, F.col("n") - 1))
    )
    neighbours = _with_neighbour_values(
        skew_join(median_chunks, chunks, chunk_key), radius_km
    ).withColumn("values", F.sort_array("values"))
    candidates = F.array(
        *(
            F.max(F.get("values", F.col("index") + offset))
            for offset in range(_N_MEDIAN_CANDIDATES)
        )
    )
    return neighbours.groupBy(*_SITE_DAY_KEY, "n_neighbours").agg(
        candidates.alias("middles")
    )


def _select_site_days(cell_stations: DataFrame) -> DataFrame:
    home_cell_stations = cell_stations.filter(F.col("cell") == F.col("home"))
    return (
        home_cell_stations.select(*_SITE_DAY_KEY, "cell")
        .distinct()
        .withColumns(to_unit_vector("lat", "lon"))
    )


def _collect_station_chunks(stations: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    unit_vector = to_unit_vector("lat", "lon")
    members = F.collect_list(F.struct("pm2_5", "location", *unit_vector)).alias(
        "members"
    )
    return (
        stations.repartition(*keys).withColumns(unit_vector).groupBy(*keys).agg(members)
    )


def _with_neighbour_values(site_chunks: DataFrame, radius_km: float) -> DataFrame:
    """Add each site-day's neighbour ``values`` from its chunk. The generator prevents evaluating the filter twice."""

    def is_neighbour(station: Column) -> Column:
        return is_within_radius(station, radius_km) & (
            F.col("is_shared") | (station["location"] != F.col("excluded"))
        )

    return site_chunks.withColumn(
        "values", F.explode(F.array(F.filter("members", is_neighbour)["pm2_5"]))
    ).drop("members")


def _lower_median_index() -> Column:
    return F.greatest(F.floor((F.col("n_neighbours") - 1) / 2), F.lit(0)).cast("int")


def neighbour_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily PM2.5 with the median within 3 km to distinguish local sources and faults from area-wide smog."""
    return compare_with_neighbours(read_archive(spark, data_dir))
