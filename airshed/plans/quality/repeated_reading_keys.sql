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
), p AS (
    SELECT timestamp, location, lat, lon, count(*) AS n, count(DISTINCT (pm10, pm2_5)) AS versions
    FROM pollution
    GROUP BY ALL
), w AS (
    SELECT timestamp, location, lat, lon, count(*) AS n, count(DISTINCT (temperature, humidity, pressure)) AS versions
    FROM weather
    GROUP BY ALL
)
SELECT timestamp, location, lat, lon, coalesce(p.n, 0) AS n_pollution, coalesce(w.n, 0) AS n_weather,
       coalesce(p.versions, 0) AS n_pollution_versions, coalesce(w.versions, 0) AS n_weather_versions,
       coalesce(p.n * w.n, 0) AS n_pairs
FROM p FULL JOIN w USING (timestamp, location, lat, lon)
WHERE p.n > 1 OR w.n > 1
