WITH pollution AS (
    SELECT timestamp, location, lat, lon, CAST(timestamp AS DATE) AS date, p1 AS pm10, p2 AS pm2_5
    FROM pollution_readings
    WHERE timestamp IS NOT NULL AND location IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND NOT isnan(p1) AND NOT isnan(p2)
), centred AS (
    SELECT *, median(pm2_5) OVER (PARTITION BY location, date) AS median_pm2_5 FROM pollution
), scaled AS (
    SELECT *, median(abs(pm2_5 - median_pm2_5)) OVER (PARTITION BY location, date) AS mad FROM centred
), checked AS (
    SELECT *, mad > 0 AND pm2_5 - median_pm2_5 > 5 * 1.4826 * mad AS is_spike FROM scaled
)
SELECT location, date, count(*) AS n_readings, count(*) FILTER (is_spike) AS n_spikes, median_pm2_5, mad,
       avg(pm2_5) AS mean_pm2_5, avg(pm2_5) FILTER (NOT is_spike) AS mean_without_spikes
FROM checked
GROUP BY ALL
HAVING n_readings >= 10 AND n_spikes > 0
