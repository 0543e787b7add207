WITH kept AS (
    SELECT location, timestamp, lat, lon
    FROM pollution_readings
    WHERE location IS NOT NULL AND timestamp IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    QUALIFY row_number() OVER (PARTITION BY location, timestamp ORDER BY lat, lon) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY timestamp)
              - row_number() OVER (PARTITION BY location, lat, lon ORDER BY timestamp) AS run
    FROM kept
), stays AS (
    SELECT location, lat, lon, min(timestamp) AS valid_from, count(*) AS n_timestamps
    FROM numbered
    GROUP BY location, lat, lon, run
)
SELECT location, CAST(row_number() OVER in_order AS INT) AS version, lat, lon,
       valid_from, lead(valid_from) OVER in_order AS valid_to, n_timestamps
FROM stays
WINDOW in_order AS (PARTITION BY location ORDER BY valid_from)
