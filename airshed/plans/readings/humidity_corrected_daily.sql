WITH pollution AS (
    SELECT timestamp, location, lat, lon, CAST(timestamp AS DATE) AS date, p1 AS pm10, p2 AS pm2_5
    FROM pollution_readings
    WHERE timestamp IS NOT NULL AND location IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND NOT isnan(p1) AND NOT isnan(p2)
), weather AS (
    SELECT timestamp, location, lat, lon, CAST(timestamp AS DATE) AS date, temperature, humidity, pressure
    FROM weather_readings
    WHERE timestamp IS NOT NULL AND location IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND NOT isnan(temperature) AND NOT isnan(humidity) AND NOT isnan(pressure)
), pairs AS (
    SELECT *, least(greatest(humidity, 0), 95) / 100 AS activity, 1 + 0.4 / 1.65 * activity / (1 - activity) AS growth
    FROM pollution JOIN weather USING (timestamp, location, lat, lon, date)
)
SELECT location, lat, lon, date, count(*) AS n_pairs, avg(pm10) AS avg_pm10, avg(pm2_5) AS avg_pm2_5,
       avg(pm10 / growth) AS dry_pm10, avg(pm2_5 / growth) AS dry_pm2_5,
       avg(CAST(humidity >= 100 AS INT)) AS saturated_share
FROM pairs
GROUP BY ALL
