SELECT printf('%d-%02d', year, month) AS period, location, lat, lon, date, COLUMNS('^avg_'),
       concat_ws(' | ', 'location ' || location,
           CASE WHEN NOT isnan(avg_pm10) THEN printf('avg_pm10: %.2f', avg_pm10) END,
           CASE WHEN NOT isnan(avg_pm2_5) THEN printf('avg_pm2_5: %.2f', avg_pm2_5) END,
           CASE WHEN NOT isnan(avg_temperature) THEN printf('avg_temperature: %.2f', avg_temperature) END,
           CASE WHEN NOT isnan(avg_humidity) THEN printf('avg_humidity: %.2f', avg_humidity) END,
           CASE WHEN NOT isnan(avg_pressure) THEN printf('avg_pressure: %.2f', avg_pressure) END) AS hover
FROM daily_archive SEMI JOIN dashboard_selections USING (year, month)
