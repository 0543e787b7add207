WITH hourly AS (
    SELECT location, sensor_id, date_trunc('hour', timestamp) AS hour, avg(p2) AS pm2_5
    FROM pollution_readings
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND NOT isnan(location + lat + lon + p1 + p2)
    GROUP BY ALL
), compared AS (
    SELECT a.location, a.sensor_id, round(a.pm2_5, 9) AS x, round(avg(b.pm2_5), 9) AS y
    FROM hourly a JOIN hourly b ON a.location = b.location AND a.hour = b.hour AND a.sensor_id <> b.sensor_id
    GROUP BY a.location, a.sensor_id, a.hour, a.pm2_5
)
SELECT location, sensor_id, count(*) AS n_hours, avg(x - y) AS bias, sqrt(avg(pow(x - y, 2))) AS rmse,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM compared
GROUP BY ALL
