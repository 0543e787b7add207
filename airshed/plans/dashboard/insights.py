"""Text findings: when and where PM2.5 is highest, and whether it correlates with cold or dry weather."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.numeric import arg_max, arg_min, pearson
from airshed.operators.metric_means import average_by_group, replace_nan_with_null
from airshed.sources.tables import read_archive

# A correlation strictly below this threshold is reported as a finding.
WEATHER_CORRELATION_THRESHOLD = -0.2


def compute_key_facts(daily: DataFrame) -> DataFrame:
    """Return one row with the highest and lowest months and locations by PM2.5, plus the weather correlations.

    The result is empty if there is no PM2.5 data.
    """
    grouped_stats = (
        replace_nan_with_null(daily)
        .groupingSets([["month"], ["location"], []], "month", "location")
        .agg(F.avg("avg_pm2_5").alias("pm2_5"), *_weather_correlations())
        .withColumns(
            {
                f"{key}_pm2_5": F.when(F.col(key).isNotNull(), F.col("pm2_5"))
                for key in ("month", "location")
            }
        )
    )
    is_overall = F.col("month").isNull() & F.col("location").isNull()
    facts = grouped_stats.agg(
        *_argmax_argmin_aggregates(
            "month", "highest_month", "lowest_month", "month_pm2_5"
        ),
        *_argmax_argmin_aggregates(
            "location", "worst_location", "best_location", "location_pm2_5"
        ),
        *(
            F.max(F.when(is_overall, F.col(corr_col))).alias(corr_col)
            for corr_col in ("r_temperature", "r_humidity")
        ),
    )
    return facts.filter(F.col("highest_month").isNotNull())


def build_findings(
    facts: DataFrame, threshold: float = WEATHER_CORRELATION_THRESHOLD
) -> DataFrame:
    """Build one message row per finding. Each finding type has a fixed position, even if others are omitted."""

    def extremes_finding(code: str, highest: str, lowest: str, template: str) -> Column:
        return to_struct(
            code,
            F.col(highest),
            F.col(lowest),
            F.lit(None),
            F.format_string(template, highest, lowest),
        )

    def weather_finding(code: str, corr: str, message: str) -> Column:
        return F.when(
            F.col(corr) < threshold,
            to_struct(code, F.lit(None), F.lit(None), F.col(corr), F.lit(message)),
        )

    def to_struct(
        code: str, highest: Column, lowest: Column, corr: Column, message: Column
    ) -> Column:
        schema = "struct<code: string, highest: bigint, lowest: bigint, r: double, message: string>"
        return F.struct(F.lit(code), highest, lowest, corr, message).cast(schema)

    findings = F.array(
        extremes_finding(
            "months",
            "highest_month",
            "lowest_month",
            "PM2.5 peaks in month %d and bottoms out in month %d.",
        ),
        extremes_finding(
            "locations",
            "worst_location",
            "best_location",
            "Location %d has the most PM2.5 and %d the least.",
        ),
        weather_finding("cold", "r_temperature", "Cold days go with more PM2.5."),
        weather_finding("dry", "r_humidity", "Dry days go with more PM2.5."),
    )
    return (
        facts.select(F.posexplode(findings).alias("index", "finding"))
        .filter(F.col("finding").isNotNull())
        .select((F.col("index") + 1).alias("position"), "finding.*")
    )


def with_narrative(
    facts: DataFrame, threshold: float = WEATHER_CORRELATION_THRESHOLD
) -> DataFrame:
    """Add a ``narrative`` summary column. Weather is mentioned only for correlations below ``threshold``."""
    sentences = (
        F.format_string(
            "Over the year, fine dust is heaviest in month %d and lightest in month %d.",
            "highest_month",
            "lowest_month",
        ),
        F.format_string(
            "Across the network, location %d has the highest mean and location %d the lowest.",
            "worst_location",
            "best_location",
        ),
        F.when(F.col("r_temperature") < threshold, "Levels are higher on cold days."),
        F.when(
            F.col("r_humidity") < threshold, "Levels are higher when the air is dry."
        ),
        F.lit(
            "Measures will do most good at the worst location and in the worst month."
        ),
    )
    return facts.withColumn("narrative", F.concat_ws(" ", *sentences))


def build_findings_by_location(
    daily: DataFrame, threshold: float = WEATHER_CORRELATION_THRESHOLD
) -> DataFrame:
    """Build the seasonal and weather findings for each location with PM2.5 data."""
    seasonal_extremes = (
        _average_pm2_5_by(daily, "location", "month")
        .groupBy("location")
        .agg(*_argmax_argmin_aggregates("month", "highest_month", "lowest_month"))
    )
    correlations = (
        replace_nan_with_null(daily).groupBy("location").agg(*_weather_correlations())
    )
    corr_col_by_flag = {"cold_finding": "r_temperature", "dry_finding": "r_humidity"}
    return seasonal_extremes.join(correlations, "location").withColumns(
        {
            flag: F.coalesce(F.col(corr_col) < threshold, F.lit(False))
            for flag, corr_col in corr_col_by_flag.items()
        }
    )


def _average_pm2_5_by(daily: DataFrame, *keys: str) -> DataFrame:
    return average_by_group(daily, keys, "avg_pm2_5", "pm2_5")


def _argmax_argmin_aggregates(
    key: str, max_alias: str, min_alias: str, value_col: str = "pm2_5"
) -> list[Column]:
    return [
        arg_max(key, value_col).alias(max_alias),
        arg_min(key, value_col).alias(min_alias),
    ]


def _weather_correlations() -> list[Column]:
    return [
        pearson("avg_pm2_5", f"avg_{metric}").alias(f"r_{metric}")
        for metric in ("temperature", "humidity")
    ]


def insight_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most and least polluted month and location, and any PM2.5 correlation with cold or dry weather."""
    return build_findings(compute_key_facts(read_archive(spark, data_dir)))


def insight_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's summary paragraph with its supporting facts."""
    return with_narrative(compute_key_facts(read_archive(spark, data_dir)))


def location_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seasonal and weather findings per location."""
    return build_findings_by_location(read_archive(spark, data_dir))
