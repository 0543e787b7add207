WITH RECURSIVE archive AS (
    SELECT location, lat, lon, date, year, month,
           CASE WHEN NOT isnan(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END
    FROM daily_archive
), locations AS (
    SELECT location, avg(avg_pm2_5) AS mean_pm2_5,
           first(lat ORDER BY date DESC, lat, lon) AS lat, first(lon ORDER BY date DESC, lat, lon) AS lon
    FROM archive
    GROUP BY location
), polluted AS (
    SELECT * FROM locations WHERE mean_pm2_5 > (SELECT avg(mean_pm2_5) FROM locations)
), links AS (
    SELECT a.location, b.location AS other
    FROM polluted a JOIN polluted b ON 2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= 2
), reachable AS (
    SELECT location, location AS other FROM polluted
    UNION
    SELECT reachable.location, links.other FROM reachable JOIN links ON links.location = reachable.other
)
SELECT location, mean_pm2_5, min(other) AS region, count(*) AS region_size
FROM polluted JOIN reachable USING (location)
GROUP BY ALL
