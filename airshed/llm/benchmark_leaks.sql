WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), numbered AS (
    SELECT doc_id, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM numbered
), windows AS (
    SELECT doc_id, item_id, place, width, array_to_string(run[1:width], ' ') AS wording
    FROM ahead, widths
    WHERE len(run) >= width AND (item_id IS NULL OR width = least(n_words, 10))
), matches AS (
    SELECT d.doc_id, i.item_id, d.place, d.width, d.place - i.place AS shift,
           d.place - row_number() OVER (PARTITION BY d.doc_id, i.item_id, d.place - i.place ORDER BY d.place) AS passage
    FROM windows d JOIN windows i USING (wording)
    WHERE d.doc_id IS NOT NULL AND i.item_id IS NOT NULL
), passages AS (
    SELECT doc_id, item_id, range(min(place), max(place + width)) AS hit
    FROM matches
    GROUP BY doc_id, item_id, shift, passage
), leaks AS (
    SELECT doc_id, len(list_distinct(flatten(list(hit)))) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id)), ',') AS items, max(len(hit)) AS longest_match
    FROM passages
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, leaks.n_hit IS NOT NULL AS contaminated,
       coalesce(longest_match, 0) AS longest_match
FROM split LEFT JOIN leaks USING (doc_id)
WHERE split.doc_id IS NOT NULL
