WITH readings AS (
    SELECT 'pollution' AS feed, timestamp, location, lat, lon, p1 + p2 AS measures FROM pollution_readings
    UNION ALL
    SELECT 'weather', timestamp, location, lat, lon, temperature + humidity + pressure FROM weather_readings
), checked AS (
    SELECT *, coalesce(timestamp IS NOT NULL AND location IS NOT NULL AND NOT isnan(lat + lon + measures), false)
              AS is_complete
    FROM readings
), outcomes AS (
    SELECT feed, location, CASE
        WHEN NOT is_complete THEN 'incomplete'
        WHEN EXISTS (FROM checked b WHERE b.is_complete AND b.feed <> a.feed AND b.timestamp = a.timestamp
                     AND b.location = a.location AND b.lat = a.lat AND b.lon = a.lon) THEN 'matched'
        WHEN EXISTS (FROM checked b WHERE b.is_complete AND b.feed <> a.feed AND b.timestamp = a.timestamp
                     AND b.location = a.location) THEN 'position'
        ELSE 'alone' END AS outcome
    FROM checked a
)
SELECT feed, location, count(*) AS n_rows,
       count(*) FILTER (outcome = 'incomplete') AS n_incomplete, count(*) FILTER (outcome = 'matched') AS n_matched,
       count(*) FILTER (outcome = 'position') AS n_position_differs, count(*) FILTER (outcome = 'alone') AS n_no_partner
FROM outcomes
GROUP BY ALL
