WITH archive AS (
    SELECT location, lat, lon, date, year, month,
           CASE WHEN NOT isnan(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END
    FROM daily_archive
), means AS (
    SELECT year, month, location, avg(avg_pm10) AS avg_pm10, avg(avg_pm2_5) AS avg_pm2_5 FROM archive GROUP BY ALL
), leaders AS (
    SELECT year, month,
           CAST(row_number() OVER (PARTITION BY year, month ORDER BY avg_pm2_5 DESC, location) AS INT) AS rank,
           location, avg_pm10, avg_pm2_5
    FROM means
    WHERE avg_pm2_5 IS NOT NULL
    QUALIFY rank <= 5
)
SELECT *, count(*) OVER (PARTITION BY location) AS n_top_periods FROM leaders
