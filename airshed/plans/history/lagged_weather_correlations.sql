WITH archive AS (
    SELECT location, lat, lon, date, year, month,
           CASE WHEN NOT isnan(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END
    FROM daily_archive
), metric_values AS (
    SELECT * FROM archive
    UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_pm10, avg_pm2_5, avg_temperature, avg_humidity, avg_pressure))
), days AS (
    SELECT location, date, metric, avg(value) AS value FROM metric_values WHERE value IS NOT NULL GROUP BY ALL
), lags AS (
    SELECT metric, CAST(unnest(range(8)) AS INT) AS lag_days
    FROM (VALUES ('avg_temperature'), ('avg_humidity'), ('avg_pressure')) metrics(metric)
), pairs AS (
    SELECT w.metric, lag_days, w.value AS x, p.value AS y
    FROM days w JOIN lags USING (metric)
    JOIN days p ON p.metric = 'avg_pm2_5' AND p.location = w.location AND p.date = w.date + lag_days
)
SELECT metric, lag_days, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM lags LEFT JOIN pairs USING (metric, lag_days)
GROUP BY ALL
