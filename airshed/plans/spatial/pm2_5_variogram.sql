WITH stations AS (
    SELECT location, lat, lon, date, year, month, avg(avg_pm2_5) AS pm2_5
    FROM daily_archive WHERE NOT isnan(avg_pm2_5) GROUP BY ALL
), pairs AS (
    SELECT a.year, a.month, a.pm2_5 - b.pm2_5 AS difference,
           round(2000 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS metres
    FROM stations a JOIN stations b ON a.date = b.date AND a.location < b.location
)
SELECT year, month, CAST(floor(metres / 500) * 500 AS INT) AS distance_from, count(*) AS n_pairs,
       avg(metres) AS mean_distance, avg(difference * difference) / 2 AS semivariance
FROM pairs
WHERE metres < 10000
GROUP BY ALL
