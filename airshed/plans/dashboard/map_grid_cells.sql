WITH archive AS (
    SELECT location, lat, lon, date, year, month,
           CASE WHEN NOT isnan(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END
    FROM daily_archive
)
SELECT year, month, CAST(floor(lat * 64) AS INT) AS cell_row, CAST(floor(lon * 64) AS INT) AS cell_col,
       count(*) AS n_rows, count(DISTINCT location) AS n_locations,
       avg(avg_pm10) AS mean_pm10, avg(avg_pm2_5) AS mean_pm2_5, max(avg_pm2_5) AS max_pm2_5
FROM archive
GROUP BY ALL
