WITH archive AS (
    SELECT location, lat, lon, date, year, month,
           CASE WHEN NOT isnan(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END
    FROM daily_archive
), months AS (
    SELECT month, avg(avg_pm2_5) AS mean FROM archive GROUP BY ALL HAVING mean IS NOT NULL
), locations AS (
    SELECT location, avg(avg_pm2_5) AS mean FROM archive GROUP BY ALL HAVING mean IS NOT NULL
), facts AS (
    SELECT (SELECT month FROM months ORDER BY mean DESC, month LIMIT 1) AS highest_month,
           (SELECT month FROM months ORDER BY mean, month LIMIT 1) AS lowest_month,
           (SELECT location FROM locations ORDER BY mean DESC, location LIMIT 1) AS worst_location,
           (SELECT location FROM locations ORDER BY mean, location LIMIT 1) AS best_location,
           (SELECT CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
            FROM (SELECT avg_pm2_5 AS x, avg_temperature AS y FROM archive WHERE x + y IS NOT NULL)) AS r_temperature,
           (SELECT CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
            FROM (SELECT avg_pm2_5 AS x, avg_humidity AS y FROM archive WHERE x + y IS NOT NULL)) AS r_humidity
)
SELECT 1 AS position, 'months' AS code, CAST(highest_month AS BIGINT) AS highest,
       CAST(lowest_month AS BIGINT) AS lowest, CAST(NULL AS DOUBLE) AS r,
       printf('PM2.5 peaks in month %d and bottoms out in month %d.', highest_month, lowest_month) AS message
FROM facts WHERE highest_month IS NOT NULL
UNION ALL
SELECT 2, 'locations', worst_location, best_location, NULL,
       printf('Location %d has the most PM2.5 and %d the least.', worst_location, best_location)
FROM facts WHERE worst_location IS NOT NULL
UNION ALL
SELECT 3, 'cold', NULL, NULL, r_temperature, 'Cold days go with more PM2.5.' FROM facts WHERE r_temperature < -0.2
UNION ALL
SELECT 4, 'dry', NULL, NULL, r_humidity, 'Dry days go with more PM2.5.' FROM facts WHERE r_humidity < -0.2
