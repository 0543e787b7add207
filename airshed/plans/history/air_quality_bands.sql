WITH days AS (
    SELECT location, year, date, avg(avg_pm10) FILTER (NOT isnan(avg_pm10)) AS pm10,
           avg(avg_pm2_5) FILTER (NOT isnan(avg_pm2_5)) AS pm2_5
    FROM daily_archive
    GROUP BY ALL
), rated AS (
    SELECT location, year,
           CASE WHEN pm10 > 150 OR pm2_5 > 75 THEN 6 WHEN pm10 > 100 OR pm2_5 > 50 THEN 5
                WHEN pm10 > 50 OR pm2_5 > 25 THEN 4 WHEN pm10 > 40 OR pm2_5 > 20 THEN 3
                WHEN pm10 > 20 OR pm2_5 > 10 THEN 2 ELSE 1 END AS level
    FROM days
    WHERE pm10 IS NOT NULL OR pm2_5 IS NOT NULL
)
SELECT location, year, level, ['good', 'fair', 'moderate', 'poor', 'very poor', 'extremely poor'][level] AS band,
       count(*) AS n_days, count(*) / sum(count(*)) OVER (PARTITION BY location, year) AS share
FROM rated
GROUP BY location, year, level
