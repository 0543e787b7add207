WITH readings AS (
    SELECT 'pollution' AS feed, sensor_id, timestamp FROM pollution_readings
    UNION ALL
    SELECT 'weather', sensor_id, timestamp FROM weather_readings
), steps AS (
    SELECT feed, sensor_id, timestamp AS last_seen,
           lead(timestamp) OVER (PARTITION BY feed, sensor_id ORDER BY timestamp) AS back_at,
           max(timestamp) OVER (PARTITION BY feed) AS feed_end
    FROM (SELECT DISTINCT * FROM readings WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL)
)
SELECT feed, sensor_id, last_seen, back_at,
       date_diff('second', last_seen, coalesce(back_at, feed_end)) AS silent_seconds
FROM steps
WHERE silent_seconds > 7200
