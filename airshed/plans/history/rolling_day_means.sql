WITH days AS (
    SELECT location, date, avg(avg_pm10) AS pm10 FROM daily_archive WHERE NOT isnan(avg_pm10) GROUP BY ALL
)
SELECT a.location, a.date, a.pm10, count(*) AS n_days, avg(b.pm10) AS window_mean, max(b.pm10) AS window_max
FROM days a JOIN days b ON a.location = b.location AND b.date BETWEEN a.date - 60 AND a.date
GROUP BY ALL
