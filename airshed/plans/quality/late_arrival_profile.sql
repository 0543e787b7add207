WITH readings AS (
    SELECT 'pollution' AS feed, timestamp, received_at FROM pollution_readings
    UNION ALL
    SELECT 'weather', timestamp, received_at FROM weather_readings
), delays AS (
    SELECT *, CAST(timestamp AS DATE) AS date, date_diff('second', timestamp, received_at) AS delay
    FROM readings
    WHERE timestamp IS NOT NULL
)
SELECT feed, date, count(*) AS n_rows, count(*) FILTER (delay > 86400) AS n_late,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
       max(delay) AS max_delay, max(received_at) AS complete_at
FROM delays
GROUP BY feed, date
