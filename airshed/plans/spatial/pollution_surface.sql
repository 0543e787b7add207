WITH stations AS (
    SELECT year, month, location, lat, lon, avg(avg_pm2_5) AS value
    FROM daily_archive
    WHERE NOT isnan(avg_pm2_5)
    GROUP BY ALL
), candidates AS (
    -- Eight nodes to either side cover 2 km up to 80 degrees of latitude.
    SELECT *, CAST(floor(lon * 64) + unnest(range(-8, 10)) AS INT) AS node_col
    FROM (SELECT *, CAST(floor(lat * 64) + unnest(range(-2, 4)) AS INT) AS node_row FROM stations)
), measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(pow(sin(radians(node_row / 64 - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(node_row / 64)) * pow(sin(radians(node_col / 64 - lon) / 2), 2))) AS km,
        1 / pow(greatest(km, 0.05), 2) AS weight
    FROM candidates
)
SELECT year, month, node_row, node_col, count(*) AS n_stations, sum(weight * value) / sum(weight) AS pm2_5
FROM measured
WHERE km <= 2
GROUP BY ALL
