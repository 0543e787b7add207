"""Export of all dashboard tables for one selection in a single run.

The filters do not apply to every table. The map and the summary cover the selected month at all locations,
the trend covers the selected locations on all dates, and everything else covers the whole table.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.plans.dashboard.filters import Selection
from airshed.plans.dashboard.insights import (
    build_findings,
    compute_key_facts,
    with_narrative,
)
from airshed.plans.dashboard.maps import to_map_points
from airshed.plans.dashboard.rankings import get_most_polluted
from airshed.plans.dashboard.summaries import (
    correlate_metrics,
    describe_periods,
    build_seasonal_series,
)
from airshed.plans.dashboard.trends import build_trend
from airshed.schemas import METRICS, POLLUTION_METRICS
from airshed.sources import storage
from airshed.sources.tables import read_archive, write_table
from airshed.workspace import materialize, create_scratch_dir

_CONCURRENT_WRITES = 4


def write_report(
    daily_df: DataFrame, output_path: str, selection: Selection = Selection()
) -> dict[str, DataFrame]:
    """Write each dashboard table to its own directory under ``output_path`` and return the written tables by name."""
    selection = selection.completed(daily_df)
    period_df = selection.period_rows(daily_df)
    facts = materialize(compute_key_facts(daily_df), "facts")
    tables = {
        "summary": describe_periods(period_df),
        "seasonal": build_seasonal_series(daily_df),
        "correlation": correlate_metrics(daily_df),
        "top": get_most_polluted(daily_df),
        "years": _get_distinct_values(daily_df, "year"),
        "months": _get_distinct_values(
            daily_df.filter(F.col("year") == selection.year), "month"
        ),
        "locations": _get_distinct_values(period_df, "location"),
        "map_points": to_map_points(period_df),
        "trend": build_trend(daily_df, selection),
        "findings": build_findings(facts),
        "narrative": with_narrative(facts),
    }

    @inheritable_thread_target(daily_df.sparkSession)
    def write(name: str) -> DataFrame:
        return write_table(tables[name], storage.child(output_path, name))

    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        return dict(zip(tables, pool.map(write, tables), strict=True))


def combine_report_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the four numeric tables in long format: ``section``, ``item``, ``metric`` and unrounded ``value``."""
    correlation = tables["correlation"].withColumnRenamed("metric", "item")
    sections = {
        "summary": tables["summary"].select("statistic", "metric", "value"),
        "seasonal": tables["seasonal"].select("month", "variable", "value"),
        "correlation": correlation.unpivot("item", list(METRICS), "metric", "value"),
        "top": tables["top"].unpivot(
            "location", list(POLLUTION_METRICS), "metric", "value"
        ),
    }
    section_dfs = (
        df.toDF("item", "metric", "value").select(
            F.lit(section).alias("section"),
            F.col("item").cast("string"),
            "metric",
            "value",
        )
        for section, df in sections.items()
    )
    return reduce(DataFrame.unionByName, section_dfs)


def _get_distinct_values(daily_df: DataFrame, column: str) -> DataFrame:
    return daily_df.select(column).distinct().orderBy(column)


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard metrics for the default selection: first month, first location, PM10 over 60 days."""
    return combine_report_metrics(
        write_report(read_archive(spark, data_dir), create_scratch_dir(spark, "report"))
    )
