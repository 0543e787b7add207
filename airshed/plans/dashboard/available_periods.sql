SELECT year, month, printf('%d-%02d', year, month) AS label,
       CAST(dense_rank() OVER (ORDER BY year) AS INT) AS year_position,
       CAST(row_number() OVER (PARTITION BY year ORDER BY month) AS INT) AS month_position
FROM (SELECT DISTINCT year, month FROM daily_archive)
