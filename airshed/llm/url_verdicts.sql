WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
), policy (rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), by_site AS (
    SELECT page_id, rule_host || rule_path AS rule, verdict
    FROM parts JOIN policy ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), signs AS (
    SELECT page_id, '^' || word || '^' AS pattern
    FROM parts, unnest(['ads', 'adult', 'bets', 'casino', 'pills', 'poker', 'porn', 'spam', 'viagra', 'xxx']) t(word)
    WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
    UNION ALL
    SELECT page_id, '/' || word || '^'
    FROM parts, unnest(['cart', 'checkout', 'login', 'signup', 'wp-admin']) t(word)
    WHERE regexp_matches(lower(path), '/' || word || '([^a-z0-9]|$)')
    UNION ALL
    SELECT page_id, '.' || word || '|'
    FROM parts, unnest(['apk', 'exe', 'gif', 'iso', 'jpg', 'mp3', 'mp4', 'png', 'zip']) t(word)
    WHERE ends_with(lower(path), '.' || word)
), by_pattern AS (
    SELECT page_id, max(pattern) AS pattern FROM signs ANTI JOIN by_site USING (page_id) GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM parts LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
