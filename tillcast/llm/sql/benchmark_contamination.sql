WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
),
windows AS (
    SELECT is_item, id, width, unnest(starts) AS start,
           unnest(list_transform(starts, lambda s: array_to_string(words[s:s + width - 1], ' '))) AS gram
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts FROM texts, widths)
    WHERE NOT is_item OR width = least(len(words), 10)
),
hits AS (
    SELECT found.id, sought.id::VARCHAR AS item, unnest(range(found.start, found.start + found.width)) AS word
    FROM windows AS found
    JOIN windows AS sought USING (gram)
    WHERE sought.is_item AND NOT found.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (id)
GROUP BY id, n_words
