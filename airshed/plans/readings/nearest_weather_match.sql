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
), nearest AS (
    SELECT p.location, p.timestamp, w.timestamp AS weather_timestamp, temperature, humidity, pressure
    FROM (SELECT DISTINCT location, timestamp, unnest([date - 1, date, date + 1]) AS date FROM pollution) p
    JOIN weather w USING (location, date)
    WHERE abs(epoch(w.timestamp) - epoch(p.timestamp)) <= 300
    QUALIFY row_number() OVER (
        PARTITION BY p.location, p.timestamp
        ORDER BY abs(epoch(w.timestamp) - epoch(p.timestamp)), w.timestamp, temperature, humidity, pressure) = 1
)
SELECT timestamp, location, lat, lon, pm10, pm2_5, weather_timestamp, temperature, humidity, pressure
FROM pollution LEFT JOIN nearest USING (location, timestamp)
