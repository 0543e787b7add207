WITH archive AS (
    SELECT location, lat, lon, date, year, month,
           CASE WHEN NOT isnan(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END
    FROM daily_archive
), seasons AS (
    SELECT location, first(month ORDER BY mean DESC, month) AS highest_month,
           first(month ORDER BY mean, month) AS lowest_month
    FROM (SELECT location, month, avg(avg_pm2_5) AS mean FROM archive GROUP BY ALL HAVING mean IS NOT NULL)
    GROUP BY location
), temperature AS (
    SELECT location, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r_temperature
    FROM (SELECT location, avg_pm2_5 AS x, avg_temperature AS y FROM archive WHERE x + y IS NOT NULL)
    GROUP BY location
), humidity AS (
    SELECT location, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r_humidity
    FROM (SELECT location, avg_pm2_5 AS x, avg_humidity AS y FROM archive WHERE x + y IS NOT NULL)
    GROUP BY location
)
SELECT *, coalesce(r_temperature < -0.2, false) AS cold_finding, coalesce(r_humidity < -0.2, false) AS dry_finding
FROM seasons LEFT JOIN temperature USING (location) LEFT JOIN humidity USING (location)
