WITH archive AS (
    SELECT location, lat, lon, date, year, month,
           CASE WHEN NOT isnan(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END
    FROM daily_archive
)
SELECT location, year, month, count(*) AS n_rows, count(DISTINCT location) AS n_locations, avg(COLUMNS('^avg_'))
FROM archive
GROUP BY CUBE (location, year, month)
HAVING count(*) > 0
