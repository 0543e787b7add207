SELECT year, month, location,
       location = min(location) OVER (PARTITION BY year, month) AS is_default,
       row_number() OVER (ORDER BY year, month, location) = 1 AS is_opening
FROM (SELECT DISTINCT year, month, location FROM daily_archive)
