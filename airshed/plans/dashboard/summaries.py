"""Summary statistics, the seasonal profile and the correlation matrix of the daily table."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.dates import month_name, format_year_month
from airshed.functions.numeric import pearson, round_half_even
from airshed.operators.metric_means import compute_metric_means, replace_nan_with_null
from airshed.operators.quantiles import exact_quantiles
from airshed.schemas import METRICS, PERIOD_KEY, POLLUTION_METRICS
from airshed.sources.tables import read_archive

QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}
STATISTICS = ("count", "mean", "std", "min", *QUARTILES, "max")


def describe_periods(daily: DataFrame) -> DataFrame:
    """Compute unrounded summary statistics per year, month and metric in long format. Quartiles are exact."""
    aggregates = [
        F.count("value").cast("double").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    keys = [*PERIOD_KEY, "metric"]
    stats = exact_quantiles(
        _unpivot_metrics(daily), keys, "value", QUARTILES, aggregates
    )
    return stats.unpivot(keys, list(STATISTICS), "statistic", "value")


def build_summary_table(daily: DataFrame) -> DataFrame:
    """Pivot the summary statistics to one column per metric, rounded to two decimals for display."""
    metric_cols = (
        round_half_even(F.max(F.when(F.col("metric") == m, F.col("value")))).alias(m)
        for m in METRICS
    )
    return describe_periods(daily).groupBy(*PERIOD_KEY, "statistic").agg(*metric_cols)


def estimate_quartiles(daily: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate monthly, yearly and overall quartiles in one pass. Relative rank error is at most ``1 / accuracy``."""
    approx_quartiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    period = F.coalesce(format_year_month(), F.col("year").cast("string"), F.lit("all"))
    aggregates = {
        "n_values": F.count("*"),
        "min_value": F.min("value"),
        **{
            f"q{name.rstrip('%')}": approx_quartiles[index]
            for index, name in enumerate(QUARTILES)
        },
        "max_value": F.max("value"),
    }
    return (
        _unpivot_metrics(daily)
        .filter(F.col("value").isNotNull())
        .groupingSets(
            [["metric", *PERIOD_KEY], ["metric", "year"], ["metric"]],
            "metric",
            *PERIOD_KEY,
        )
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(period.alias("period"), "metric", *aggregates)
    )


def build_seasonal_series(daily: DataFrame) -> DataFrame:
    """Compute mean PM10 and PM2.5 per month of the year across all years, in long format ordered by month."""
    return (
        compute_metric_means(daily, ["month"])
        .withColumn("month_name", month_name("month"))
        .unpivot(["month", "month_name"], list(POLLUTION_METRICS), "variable", "value")
        .orderBy("month", "variable")
    )


def correlate_metrics(daily: DataFrame) -> DataFrame:
    """Compute the unrounded Pearson correlation matrix in one pass, using pairwise-complete observations.

    Metric pairs are aggregated as groups, not columns: one row holding all their sums is too wide for Spark codegen.
    """
    metric_pairs = list(combinations_with_replacement(sorted(METRICS), 2))

    def build_matrix_row(metric: str) -> Column:
        pair_indices = (
            metric_pairs.index(tuple(sorted((metric, other)))) for other in METRICS
        )
        corrs = (
            F.max(F.when(F.col("cell") == index, F.col("r"))) for index in pair_indices
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            *(r.alias(m) for r, m in zip(corrs, METRICS, strict=True)),
        )

    value_pairs = F.array(
        *(F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in metric_pairs)
    )
    is_diagonal = F.col("cell").isin(
        [index for index, (x, y) in enumerate(metric_pairs) if x == y]
    )
    return (
        replace_nan_with_null(daily)
        .select(F.posexplode(value_pairs).alias("cell", "values"))
        .groupBy("cell")
        .agg(pearson("values.x", "values.y").alias("r"))
        .withColumn("r", F.when(is_diagonal, F.rint("r")).otherwise(F.col("r")))
        .agg(
            F.count("*").alias("n_cells"),
            F.array(*map(build_matrix_row, METRICS)).alias("matrix"),
        )
        .filter(F.col("n_cells") > 0)
        .select(F.inline("matrix"))
    )


def _unpivot_metrics(daily: DataFrame) -> DataFrame:
    return replace_nan_with_null(daily).unpivot(
        list(PERIOD_KEY), list(METRICS), "metric", "value"
    )


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of the five metrics per month."""
    return build_summary_table(read_archive(spark, data_dir))


def approx_summary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the five metrics per month, per year and over the full history."""
    return estimate_quartiles(read_archive(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM10 and PM2.5 for each month of the year."""
    return build_seasonal_series(read_archive(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the five pollution and weather metrics, rounded to two decimals."""
    matrix = correlate_metrics(read_archive(spark, data_dir))
    return matrix.withColumns({metric: round_half_even(metric) for metric in METRICS})
