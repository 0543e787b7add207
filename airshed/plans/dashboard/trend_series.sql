WITH trend AS (
    SELECT selection_id, location, lat, lon, date, metric, window_days,
           CASE metric WHEN 'avg_pm10' THEN avg_pm10 WHEN 'avg_pm2_5' THEN avg_pm2_5
                       WHEN 'avg_temperature' THEN avg_temperature WHEN 'avg_humidity' THEN avg_humidity
                       ELSE avg_pressure END AS value,
           max(date) OVER (PARTITION BY selection_id) AS last_date
    FROM dashboard_selections JOIN selection_locations USING (selection_id) JOIN daily_archive USING (location)
)
SELECT selection_id, location, lat, lon, date, metric, value,
       CASE WHEN window_days > 0 THEN last_date - window_days END AS window_start,
       CASE WHEN window_days > 0 THEN last_date END AS window_end,
       window_days = 0 OR date >= last_date - window_days AS in_window
FROM trend
ORDER BY selection_id, date
