"""Registry of the analyses that can be run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import (
    backfill,
    build,
    merge,
    quarantine,
    refresh,
    repair,
    report,
    rollup,
    screening,
)
from airshed.plans.dashboard import filters, insights, maps, rankings, summaries, trends
from airshed.plans.history import exceedances, index_bands, series
from airshed.plans.models import clusters, drift, levels, next_day, regression
from airshed.plans.quality import (
    feeds,
    headers,
    provisional,
    reliability,
    sensors,
    spikes,
)
from airshed.plans.readings import estimates, humidity, matches, profiles
from airshed.plans.spatial import (
    borrowed_weather,
    hotspots,
    neighbours,
    surface,
    variogram,
)

Analysis = Callable[[SparkSession, str], DataFrame]

ANALYSES: dict[str, Analysis] = {
    analysis.__name__: analysis
    for analysis in (
        backfill.daily_backfill_resume,
        build.readings_to_daily_table,
        merge.daily_table_upsert,
        quarantine.csv_line_quarantine,
        refresh.daily_table_late_refresh,
        repair.daily_table_repair,
        report.dashboard_report,
        rollup.pollution_rollup,
        screening.screened_daily_means,
        filters.available_periods,
        filters.period_locations,
        insights.insight_findings,
        insights.insight_narrative,
        insights.location_insights,
        maps.map_points,
        maps.map_grid_cells,
        maps.map_point_sample,
        rankings.readings_to_top_locations,
        rankings.top_locations,
        rankings.location_ranking,
        rankings.monthly_top_locations,
        summaries.summary_statistics,
        summaries.approx_summary_quartiles,
        summaries.seasonal_profile,
        summaries.correlation_matrix,
        trends.trend_series,
        trends.selection_overviews,
        exceedances.pm10_exceedance_days,
        exceedances.pollution_episodes,
        index_bands.air_quality_bands,
        series.trend_gap_fill,
        series.rolling_day_means,
        series.year_over_year_change,
        series.lagged_weather_correlations,
        clusters.seasonal_location_clusters,
        drift.sensor_drift_detection,
        levels.coverage_adjusted_levels,
        next_day.next_day_pm2_5_forecast,
        next_day.exceedance_warning_model,
        regression.pm2_5_weather_regression,
        regression.weather_adjusted_trends,
        feeds.feed_profile,
        feeds.repeated_reading_keys,
        feeds.match_loss_audit,
        feeds.late_arrival_profile,
        headers.csv_header_check,
        provisional.provisional_day_differences,
        reliability.reporting_completeness,
        reliability.colocated_sensor_agreement,
        sensors.sensor_outages,
        sensors.stuck_sensor_runs,
        sensors.coordinate_history,
        spikes.pollution_spikes,
        estimates.approx_reading_percentiles,
        estimates.approx_network_coverage,
        humidity.humidity_corrected_daily,
        matches.clean_pollution,
        matches.clean_weather,
        matches.matched_readings,
        matches.nearest_weather_match,
        profiles.hourly_profile,
        profiles.pollution_by_weather_band,
        borrowed_weather.borrowed_weather_daily,
        hotspots.hotspot_regions,
        neighbours.neighbour_deviation,
        surface.pollution_surface,
        variogram.pm2_5_variogram,
    )
}
