WITH files AS (
    SELECT path, CASE WHEN contains(path, 'sds011sof') THEN 'pollution' ELSE 'weather' END AS family,
           regexp_split_to_array(content, '\r?\n') AS lines, lines[1] AS header,
           [trim(field[2:], '"') FOR field IN regexp_extract_all(',' || header, ',("[^"]*"|[^,]*)')] AS names
    FROM raw_files
    WHERE content <> '' AND NOT contains(path, '/') AND regexp_matches(path, 'sds011sof|bme280sof')
), lines AS (
    SELECT path, family, names, line_number, line,
           [trim(field[2:], '"') FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)')] AS fields
    FROM (SELECT path, family, names, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM files)
    WHERE line_number > 1 AND line <> ''
), parsed AS (
    SELECT path, family, line_number, line,
           TRY_CAST(regexp_extract(fields[list_position(names, 'timestamp')],
                                   '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS TIMESTAMP) AS timestamp,
           TRY_CAST(regexp_extract(fields[list_position(names, 'location')], '^-?\d+$') AS BIGINT) AS location,
           TRY_CAST(regexp_extract(fields[list_position(names, 'lat')], '^-?\d+(\.\d+)?$') AS DOUBLE) AS lat,
           TRY_CAST(regexp_extract(fields[list_position(names, 'lon')], '^-?\d+(\.\d+)?$') AS DOUBLE) AS lon,
           TRY_CAST(regexp_extract(fields[list_position(names, 'P1')], '^-?\d+(\.\d+)?$') AS DOUBLE) AS p1,
           TRY_CAST(regexp_extract(fields[list_position(names, 'P2')], '^-?\d+(\.\d+)?$') AS DOUBLE) AS p2,
           TRY_CAST(regexp_extract(fields[list_position(names, 'temperature')], '^-?\d+(\.\d+)?$') AS DOUBLE)
               AS temperature,
           TRY_CAST(regexp_extract(fields[list_position(names, 'humidity')], '^-?\d+(\.\d+)?$') AS DOUBLE) AS humidity,
           TRY_CAST(regexp_extract(fields[list_position(names, 'pressure')], '^-?\d+(\.\d+)?$') AS DOUBLE) AS pressure
    FROM lines
)
SELECT path, CAST(line_number AS BIGINT) AS line_number, family,
       CASE WHEN timestamp IS NULL THEN 'timestamp' WHEN location IS NULL THEN 'location'
            WHEN lat IS NULL THEN 'lat' WHEN lon IS NULL THEN 'lon'
            WHEN family = 'pollution' THEN CASE WHEN p1 IS NULL THEN 'P1' WHEN p2 IS NULL THEN 'P2' END
            WHEN temperature IS NULL THEN 'temperature' WHEN humidity IS NULL THEN 'humidity'
            WHEN pressure IS NULL THEN 'pressure' END AS bad_column,
       line
FROM parsed
WHERE bad_column IS NOT NULL
