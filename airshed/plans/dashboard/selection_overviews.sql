WITH archive AS (
    SELECT location, lat, lon, date, year, month,
           CASE WHEN NOT isnan(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END
    FROM daily_archive
), metric_values AS (
    SELECT * FROM archive
    UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_pm10, avg_pm2_5, avg_temperature, avg_humidity, avg_pressure))
), periods AS (
    SELECT year, month, metric, count(*) AS n_rows, count(DISTINCT location) AS n_locations, avg(value) AS period_mean
    FROM metric_values
    GROUP BY ALL
), trend AS (
    SELECT selection_id, date, value,
           window_days = 0 OR date >= max(date) OVER (PARTITION BY selection_id) - window_days AS in_window
    FROM dashboard_selections JOIN selection_locations USING (selection_id) JOIN metric_values USING (location, metric)
), trends AS (
    SELECT selection_id, count(*) AS n_rows, max(date) AS last_date,
           count(*) FILTER (in_window) AS n_in_window, avg(value) FILTER (in_window) AS window_mean
    FROM trend
    GROUP BY ALL
)
SELECT selection_id, coalesce(periods.n_rows, 0) AS n_period_rows, coalesce(n_locations, 0) AS n_period_locations,
       period_mean, coalesce(trends.n_rows, 0) AS n_trend_rows, last_date,
       coalesce(n_in_window, 0) AS n_window_rows, window_mean
FROM dashboard_selections LEFT JOIN periods USING (year, month, metric) LEFT JOIN trends USING (selection_id)
