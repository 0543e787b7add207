WITH archive AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, location, year, month,
           CASE WHEN NOT isnan(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END
    FROM daily_archive
), metric_values AS (
    SELECT * FROM archive
    UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_pm10, avg_pm2_5, avg_temperature, avg_humidity, avg_pressure))
), correlations AS (
    SELECT a.metric, b.metric AS other,
           CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
                 AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1 THEN corr(a.value, b.value) END AS r
    FROM metric_values a JOIN metric_values b USING (row_id)
    GROUP BY ALL
)
SELECT metric,
       round_even(max(r) FILTER (other = 'avg_pm10') * 100, 0) / 100 AS avg_pm10,
       round_even(max(r) FILTER (other = 'avg_pm2_5') * 100, 0) / 100 AS avg_pm2_5,
       round_even(max(r) FILTER (other = 'avg_temperature') * 100, 0) / 100 AS avg_temperature,
       round_even(max(r) FILTER (other = 'avg_humidity') * 100, 0) / 100 AS avg_humidity,
       round_even(max(r) FILTER (other = 'avg_pressure') * 100, 0) / 100 AS avg_pressure
FROM correlations
GROUP BY metric
