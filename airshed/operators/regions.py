"""Single-linkage clustering of positions into regions, without enumerating all linked pairs.

Grid cells are small enough that all positions in a cell are linked, so only the edges between cells are needed.
Cells are subdivided into tiles, and comparing one anchor position per tile resolves nearly all edges at a cost
bounded by geometry rather than point density. Individual positions are compared only where anchors are inconclusive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.geo import Grid, distance_km
from airshed.operators.components import connected_components
from airshed.operators.joins import skew_join
from airshed.operators.proximity import join_within_radius
from airshed.workspace import materialize

_TILES_PER_LINK = 6


def assign_regions(df: DataFrame, link_km: float) -> DataFrame:
    """Add a ``component`` ID shared by rows whose ``lat`` and ``lon`` are connected by hops of at most ``link_km``."""
    tile_km = link_km / _TILES_PER_LINK
    df = df.withColumns(
        {
            "cell": Grid.with_diameter(link_km).cell("lat", "lon"),
            "tile": Grid.with_diameter(tile_km).cell("lat", "lon"),
        }
    )
    df = materialize(df, "places")
    positions = df.select("cell", "tile", "lat", "lon").distinct()
    labels = connected_components(
        _build_cell_edges(positions, link_km, tile_km)
    ).withColumnRenamed("node", "cell")
    return (
        skew_join(df, labels, ["cell"], "left")
        .withColumn("component", F.coalesce("component", "cell"))
        .drop("cell", "tile")
    )


def _build_cell_edges(
    positions: DataFrame, link_km: float, tile_km: float
) -> DataFrame:
    anchors = (
        positions.groupBy("cell", "tile")
        .agg(F.min(F.struct("lat", "lon")).alias("anchor"))
        .select("cell", "tile", "anchor.*")
    )
    edge_cols = ["cell", "near_cell"]
    tile_pairs = (
        join_within_radius(anchors, _add_near_prefix(anchors), link_km + 2 * tile_km)
        .filter(F.col("cell") < F.col("near_cell"))
        .select(*edge_cols, "tile", "near_tile", "distance_km")
    )
    anchor_edges = (
        tile_pairs.filter(F.col("distance_km") <= link_km).select(*edge_cols).distinct()
    )
    candidates = (
        tile_pairs.join(anchor_edges, edge_cols, "left_anti")
        .join(positions, ["cell", "tile"])
        .alias("own")
    )
    is_linked = (
        (F.col("own.near_cell") == F.col("other.near_cell"))
        & (F.col("own.near_tile") == F.col("other.near_tile"))
        & (distance_km("lat", "lon", "near_lat", "near_lon") <= link_km)
    )
    point_edges = candidates.join(
        _add_near_prefix(positions).alias("other"), is_linked, "left_semi"
    ).select(*edge_cols)
    return anchor_edges.unionByName(point_edges).toDF("a", "b")


def _add_near_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"near_{name}" for name in df.columns))
