WITH archive AS (
    SELECT location, lat, lon, date, year, month,
           CASE WHEN NOT isnan(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END
    FROM daily_archive
), metric_values AS (
    SELECT * FROM archive
    UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_pm10, avg_pm2_5, avg_temperature, avg_humidity, avg_pressure))
), described AS (
    SELECT year, month,
           metric, CAST(count(value) AS DOUBLE) AS "count", avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS "min", quantile_cont(value, 0.25) AS "25%", quantile_cont(value, 0.5) AS "50%",
           quantile_cont(value, 0.75) AS "75%", max(value) AS "max"
    FROM metric_values
    GROUP BY ALL
)
SELECT year, month, statistic,
       round_even(max(value) FILTER (metric = 'avg_pm10') * 100, 0) / 100 AS avg_pm10,
       round_even(max(value) FILTER (metric = 'avg_pm2_5') * 100, 0) / 100 AS avg_pm2_5,
       round_even(max(value) FILTER (metric = 'avg_temperature') * 100, 0) / 100 AS avg_temperature,
       round_even(max(value) FILTER (metric = 'avg_humidity') * 100, 0) / 100 AS avg_humidity,
       round_even(max(value) FILTER (metric = 'avg_pressure') * 100, 0) / 100 AS avg_pressure
FROM described
UNPIVOT INCLUDE NULLS (value FOR statistic IN ("count", mean, std, "min", "25%", "50%", "75%", "max"))
GROUP BY year, month, statistic
