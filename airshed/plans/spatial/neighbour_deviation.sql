WITH stations AS (
    SELECT location, lat, lon, date, avg(avg_pm2_5) AS pm2_5 FROM daily_archive WHERE NOT isnan(avg_pm2_5) GROUP BY ALL
)
SELECT a.*, count(*) AS n_neighbours, median(b.pm2_5) AS neighbour_median, a.pm2_5 - median(b.pm2_5) AS deviation
FROM stations a JOIN stations b ON a.date = b.date AND a.location <> b.location
WHERE 2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= 3
GROUP BY a.location, a.lat, a.lon, a.date, a.pm2_5
