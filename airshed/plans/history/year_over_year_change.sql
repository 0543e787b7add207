WITH months AS (
    SELECT location, year, month, count(*) AS n_values, avg(avg_pm2_5) AS mean_pm2_5
    FROM daily_archive
    WHERE NOT isnan(avg_pm2_5)
    GROUP BY ALL
)
SELECT a.*, b.mean_pm2_5 AS previous_pm2_5, a.mean_pm2_5 - b.mean_pm2_5 AS change,
       100 * (a.mean_pm2_5 - b.mean_pm2_5) / nullif(b.mean_pm2_5, 0) AS change_percent
FROM months a LEFT JOIN months b ON a.location = b.location AND a.month = b.month AND a.year = b.year + 1
