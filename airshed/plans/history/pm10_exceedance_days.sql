WITH days AS (
    SELECT location, date, avg(avg_pm10) AS pm10 FROM daily_archive WHERE NOT isnan(avg_pm10) GROUP BY ALL
)
SELECT location, CAST(year(date) AS INT) AS year, count(*) AS n_days, count(*) FILTER (pm10 > 50) AS n_exceedances,
       max(pm10) AS worst_pm10, first(date ORDER BY pm10 DESC, date) AS worst_date,
       (list(date ORDER BY date) FILTER (pm10 > 50))[36] AS breach_date
FROM days
GROUP BY location, year(date)
