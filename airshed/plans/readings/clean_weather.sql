WITH weather AS (
    SELECT timestamp, location, lat, lon, CAST(timestamp AS DATE) AS date, temperature, humidity, pressure
    FROM weather_readings
    WHERE timestamp IS NOT NULL AND location IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND NOT isnan(temperature) AND NOT isnan(humidity) AND NOT isnan(pressure)
)
SELECT * FROM weather
