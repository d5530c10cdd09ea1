WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 30
), origins AS (
    SELECT DISTINCT lang, source FROM texts
), dense AS (
    SELECT lang, source, term, in_lang, count(document) AS in_source
    FROM origins JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *,
        1 + 1000000000::HUGEINT * (in_source + 5) // sum(in_source + 5) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000::HUGEINT * (in_lang + 5) // sum(in_lang + 5) OVER (PARTITION BY lang, source) AS q
    FROM dense
), distances AS (
    SELECT lang, own.source, other.source AS item, sum(abs(own.p - other.p)) AS value
    FROM shares own JOIN shares other USING (lang, term)
    GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM origins JOIN origins others(lang, item) USING (lang) LEFT JOIN distances USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE in_source > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
