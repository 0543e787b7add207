WITH days AS (
    SELECT location, date, avg(avg_pm10) AS pm10 FROM daily_archive WHERE NOT isnan(avg_pm10) GROUP BY ALL
), calendar AS (
    SELECT location, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM days
    GROUP BY location
)
SELECT c.location, c.date,
       CASE WHEN a.date = b.date THEN a.pm10
            ELSE a.pm10 + (b.pm10 - a.pm10) * (c.date - a.date) / (b.date - a.date) END AS pm10,
       a.date <> b.date AS is_filled, CAST(greatest(b.date - a.date - 1, 0) AS INT) AS gap_days
FROM calendar c
ASOF JOIN days a ON a.location = c.location AND c.date >= a.date
ASOF JOIN days b ON b.location = c.location AND c.date <= b.date
