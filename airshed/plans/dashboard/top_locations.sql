WITH means AS (
    SELECT location, avg(avg_pm10) FILTER (NOT isnan(avg_pm10)) AS pm10,
           avg(avg_pm2_5) FILTER (NOT isnan(avg_pm2_5)) AS pm2_5
    FROM daily_archive
    GROUP BY location
)
SELECT CAST(row_number() OVER (ORDER BY pm2_5 DESC, location) AS INT) AS rank, location,
       round_even(pm10 * 100, 0) / 100 AS avg_pm10, round_even(pm2_5 * 100, 0) / 100 AS avg_pm2_5
FROM means
WHERE pm2_5 IS NOT NULL
QUALIFY rank <= 5
