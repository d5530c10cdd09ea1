WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
wanted AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
),
offered AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM wanted)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM offered JOIN wanted USING (passage)
)
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
