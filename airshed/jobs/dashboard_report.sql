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
), described AS (
    SELECT metric, CAST(count(value) AS DOUBLE) AS "count", avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS "min", quantile_cont(value, 0.25) AS "25%", quantile_cont(value, 0.5) AS "50%",
           quantile_cont(value, 0.75) AS "75%", max(value) AS "max"
    FROM metric_values
    WHERE year * 12 + month = (SELECT min(year * 12 + month) FROM archive)
    GROUP BY ALL
), leaders AS (
    SELECT location FROM archive WHERE avg_pm2_5 IS NOT NULL
    GROUP BY location ORDER BY avg(avg_pm2_5) DESC, location LIMIT 5
)
SELECT 'summary' AS section, statistic AS item, metric, value
FROM described
UNPIVOT INCLUDE NULLS (value FOR statistic IN ("count", mean, std, "min", "25%", "50%", "75%", "max"))
UNION ALL
SELECT 'seasonal', CAST(month AS VARCHAR), metric, avg(value)
FROM metric_values WHERE metric IN ('avg_pm10', 'avg_pm2_5') GROUP BY month, metric
UNION ALL
SELECT 'correlation', metric, other, r FROM correlations
UNION ALL
SELECT 'top', CAST(location AS VARCHAR), metric, avg(value)
FROM metric_values JOIN leaders USING (location) WHERE metric IN ('avg_pm10', 'avg_pm2_5') GROUP BY location, metric
