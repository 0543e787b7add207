WITH archive AS (
    SELECT location, lat, lon, date, year, month,
           CASE WHEN NOT isnan(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END
    FROM daily_archive
), means AS (
    SELECT location, count(*) AS n_rows, avg(avg_pm10) AS avg_pm10, avg(avg_pm2_5) AS avg_pm2_5
    FROM archive
    GROUP BY location
), ranked AS (
    SELECT *, CASE WHEN avg_pm2_5 IS NOT NULL
                   THEN row_number() OVER (ORDER BY avg_pm2_5 DESC NULLS LAST, location) END AS rank
    FROM means
)
SELECT *, coalesce(rank <= 5, false) AS is_top FROM ranked
