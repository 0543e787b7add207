WITH days AS (
    SELECT location, date, avg(avg_pm10) AS pm10 FROM daily_archive WHERE NOT isnan(avg_pm10) GROUP BY ALL
), smog AS (
    SELECT *, lag(date) OVER (PARTITION BY location ORDER BY date) IS DISTINCT FROM date - 1 AS is_first
    FROM days
    WHERE pm10 > 50
), dated AS (
    SELECT *, max(date) FILTER (is_first) OVER (PARTITION BY location ORDER BY date) AS start_date FROM smog
)
SELECT location, start_date, max(date) AS end_date, count(*) AS n_days,
       avg(pm10) AS mean_pm10, max(pm10) AS peak_pm10
FROM dated
GROUP BY ALL
HAVING count(*) >= 2
