"""Pollution map data: individual points, grid cell aggregates and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.numeric import nan_to_null
from airshed.operators.sampling import sample_per_group
from airshed.schemas import DAY_KEY, METRICS, PERIOD_KEY, POLLUTION_METRICS
from airshed.sources.tables import read_archive, read_table

CELLS_PER_DEGREE = 64


def to_map_points(daily: DataFrame) -> DataFrame:
    """Convert each daily row to a map point with a period label and hover text listing its non-missing metrics."""
    metric_labels = (
        F.concat(
            F.lit(f"{metric}: "),
            F.call_function("format_number", nan_to_null(metric), F.lit("0.00")),
        )
        for metric in METRICS
    )
    hover_text = F.concat_ws(
        " | ",
        F.concat(F.lit("location "), F.col("location").cast("string")),
        *metric_labels,
    )
    period = F.left(F.col("date").cast("string"), F.lit(len("yyyy-MM")))
    return daily.select(
        period.alias("period"), *DAY_KEY, *METRICS, hover_text.alias("hover")
    )


def aggregate_by_grid_cell(
    daily: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Compute counts and pollution statistics per month and grid cell."""
    cell_cols = {
        "cell_row": F.floor(F.col("lat") * cells_per_degree).cast("int"),
        "cell_col": F.floor(F.col("lon") * cells_per_degree).cast("int"),
    }
    return (
        daily.withColumns(cell_cols)
        .groupBy(*PERIOD_KEY, *cell_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("location").alias("n_locations"),
            F.avg(nan_to_null("avg_pm10")).alias("mean_pm10"),
            F.avg(nan_to_null("avg_pm2_5")).alias("mean_pm2_5"),
            F.max(nan_to_null("avg_pm2_5")).alias("max_pm2_5"),
        )
    )


def sample_points(daily: DataFrame, sample_size: int = 100, seed: int = 0) -> DataFrame:
    """Draw a reproducible uniform sample of each month's rows with PM2.5. ``n_points`` is the count before sampling."""
    points = daily.filter(nan_to_null("avg_pm2_5").isNotNull()).select(
        *PERIOD_KEY, *DAY_KEY, *POLLUTION_METRICS
    )
    point_counts = points.groupBy(*PERIOD_KEY).agg(F.count("*").alias("n_points"))
    # Safe to broadcast: one row per calendar month.
    return sample_per_group(points, PERIOD_KEY, sample_size, seed).join(
        F.broadcast(point_counts), list(PERIOD_KEY)
    )


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map points for every period referenced by a saved selection."""
    periods = (
        read_table(spark, data_dir, "dashboard_selections")
        .select(*PERIOD_KEY)
        .distinct()
    )
    # Safe to broadcast: one row per calendar month.
    return to_map_points(
        read_archive(spark, data_dir).join(
            F.broadcast(periods), list(PERIOD_KEY), "left_semi"
        )
    )


def map_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each month's map points into 1/64-degree cells so the map can be rendered at any data volume."""
    return aggregate_by_grid_cell(read_archive(spark, data_dir))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a uniform sample of 100 map points per month, small enough to render in a browser."""
    return sample_points(read_archive(spark, data_dir))
