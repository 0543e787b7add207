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
SELECT *, concat_ws(' ',
    printf('Over the year, fine dust is heaviest in month %d and lightest in month %d.',
           highest_month, lowest_month),
    printf('Across the network, location %d has the highest mean and location %d the lowest.',
           worst_location, best_location),
    CASE WHEN r_temperature < -0.2 THEN 'Levels are higher on cold days.' END,
    CASE WHEN r_humidity < -0.2 THEN 'Levels are higher when the air is dry.' END,
    'Measures will do most good at the worst location and in the worst month.') AS narrative
FROM facts
WHERE highest_month IS NOT NULL
