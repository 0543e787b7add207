WITH pollution AS (
    SELECT timestamp, location, lat, lon, CAST(timestamp AS DATE) AS date, p1 AS pm10, p2 AS pm2_5
    FROM pollution_readings
    WHERE timestamp IS NOT NULL AND location IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND NOT isnan(p1) AND NOT isnan(p2)
), days AS (
    SELECT location, date, count(DISTINCT hour(timestamp)) AS n FROM pollution GROUP BY ALL
)
SELECT location, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       count(*) AS n_days, count(*) FILTER (n >= 18) AS n_valid_days, CAST(sum(n) AS BIGINT) AS n_hours,
       sum(n) / (24 * max(day(last_day(date)))) AS coverage
FROM days
GROUP BY ALL
