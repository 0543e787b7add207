WITH cells AS (
    SELECT 'pollution' AS feed, timestamp, column_name, value
    FROM pollution_readings UNPIVOT INCLUDE NULLS (value FOR column_name IN (lat, lon, p1, p2))
    UNION ALL
    SELECT 'weather', timestamp, column_name, value
    FROM weather_readings UNPIVOT INCLUDE NULLS (value FOR column_name IN (lat, lon, temperature, humidity, pressure))
)
SELECT feed, coalesce(strftime(timestamp, '%Y-%m'), 'unknown') AS period, column_name, count(*) AS n_rows,
       count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (isnan(value)) AS n_nan,
       min(value) FILTER (NOT isnan(value)) AS min_value, max(value) FILTER (NOT isnan(value)) AS max_value,
       avg(value) FILTER (NOT isnan(value)) AS mean_value
FROM cells
GROUP BY ALL
