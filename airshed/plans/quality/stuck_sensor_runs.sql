WITH kept AS (
    SELECT sensor_id, timestamp, p1, p2
    FROM pollution_readings
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND NOT isnan(p1) AND NOT isnan(p2)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, timestamp ORDER BY p1, p2) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp)
              - row_number() OVER (PARTITION BY sensor_id, p1, p2 ORDER BY timestamp) AS run
    FROM kept
)
SELECT sensor_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS n_readings, p1, p2
FROM numbered
GROUP BY sensor_id, p1, p2, run
HAVING count(*) >= 6
