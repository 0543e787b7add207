WITH pollution AS (
    SELECT timestamp, location, lat, lon, p1, p2 FROM pollution_readings
    WHERE NOT isnan(lat) AND NOT isnan(lon) AND NOT isnan(p1) AND NOT isnan(p2)
), weather AS (
    SELECT timestamp, location, lat, lon, temperature, humidity, pressure FROM weather_readings
    WHERE NOT isnan(temperature) AND NOT isnan(humidity) AND NOT isnan(pressure)
), both_sides AS (
    SELECT location, lat, lon, date, true AS is_stored,
           [avg_pm10, avg_pm2_5, avg_temperature, avg_humidity, avg_pressure] AS figures
    FROM daily_archive
    UNION ALL
    SELECT location, lat, lon, CAST(timestamp AS DATE), false, [p1, p2, temperature, humidity, pressure]
    FROM pollution JOIN weather USING (timestamp, location, lat, lon)
), by_metric AS (
    SELECT *, unnest(figures) AS figure,
           unnest(['avg_pm10', 'avg_pm2_5', 'avg_temperature', 'avg_humidity', 'avg_pressure']) AS metric
    FROM both_sides
    WHERE (SELECT max(date) FROM daily_archive) - date BETWEEN 0 AND 6
)
SELECT location, lat, lon, date, metric,
       count(*) FILTER (is_stored) AS n_archive_rows, count(*) FILTER (NOT is_stored) AS n_pairs,
       avg(figure) FILTER (is_stored AND NOT isnan(figure)) AS archive_value,
       avg(figure) FILTER (NOT is_stored) AS feed_value, archive_value - feed_value AS difference
FROM by_metric
GROUP BY location, lat, lon, date, metric
