WITH files AS (
    SELECT path, CASE WHEN contains(path, 'sds011sof') THEN 'pollution' ELSE 'weather' END AS family,
           regexp_split_to_array(content, '\r?\n') AS lines, lines[1] AS header,
           [trim(field[2:], '"') FOR field IN regexp_extract_all(',' || header, ',("[^"]*"|[^,]*)')] AS names
    FROM raw_files
    WHERE content <> '' AND NOT contains(path, '/') AND regexp_matches(path, 'sds011sof|bme280sof')
), usual AS (
    SELECT family, header AS usual_header
    FROM files
    GROUP BY family, header
    QUALIFY row_number() OVER (PARTITION BY family ORDER BY count(*) DESC, header) = 1
), required AS (
    SELECT 'pollution' AS family, ['timestamp', 'location', 'lat', 'lon', 'P1', 'P2'] AS wanted
    UNION ALL
    SELECT 'weather', ['timestamp', 'location', 'lat', 'lon', 'temperature', 'humidity', 'pressure']
)
SELECT path, family, CAST(len(names) AS INT) AS n_columns,
       coalesce(array_to_string([n FOR n IN wanted IF NOT list_contains(names, n)], ','), '') AS missing_columns,
       header = usual_header AS is_usual
FROM files JOIN usual USING (family) JOIN required USING (family)
