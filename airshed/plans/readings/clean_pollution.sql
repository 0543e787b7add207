WITH pollution AS (
    SELECT timestamp, location, lat, lon, CAST(timestamp AS DATE) AS date, p1 AS pm10, p2 AS pm2_5
    FROM pollution_readings
    WHERE timestamp IS NOT NULL AND location IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND NOT isnan(p1) AND NOT isnan(p2)
)
SELECT * FROM pollution
