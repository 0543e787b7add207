SELECT *, count(*) OVER (PARTITION BY location, lat, lon, date) > 1 AS has_conflict
FROM (SELECT *, count(*) AS n_copies FROM daily_archive GROUP BY ALL)
