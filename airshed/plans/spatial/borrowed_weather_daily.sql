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
    SELECT location, lat, lon, date, avg(pm10) AS avg_pm10, avg(pm2_5) AS avg_pm2_5 FROM pollution GROUP BY ALL
), w AS (
    SELECT location, lat, lon, date,
           avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure
    FROM weather
    GROUP BY ALL
), nearest AS (
    SELECT p.location, p.lat, p.lon, date, w.location AS weather_location, avg_temperature, avg_humidity, avg_pressure,
           round(1000 * 2 * 6371 * asin(sqrt(pow(sin(radians(w.lat - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(w.lat)) * pow(sin(radians(w.lon - p.lon) / 2), 2)))) AS metres
    FROM p JOIN w USING (date)
    WHERE metres <= 5000
    QUALIFY row_number() OVER (PARTITION BY p.location, p.lat, p.lon, date
                               ORDER BY metres, w.location <> p.location, w.location, w.lat, w.lon) = 1
)
SELECT * EXCLUDE (metres) FROM p LEFT JOIN nearest USING (location, lat, lon, date)
