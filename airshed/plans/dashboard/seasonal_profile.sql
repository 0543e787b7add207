WITH archive AS (
    SELECT location, lat, lon, date, year, month,
           CASE WHEN NOT isnan(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END
    FROM daily_archive
), metric_values AS (
    SELECT * FROM archive
    UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_pm10, avg_pm2_5, avg_temperature, avg_humidity, avg_pressure))
)
SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_name, metric AS variable, avg(value) AS value
FROM metric_values
WHERE metric IN ('avg_pm10', 'avg_pm2_5')
GROUP BY month, metric
ORDER BY month, metric
