WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), patterns AS (
    SELECT item_id, least(10, len(words)) AS width,
        unnest([array_to_string(words[i : i + 9], ' ')
            FOR i IN generate_series(1, greatest(1, len(words) - 9))]) AS passage
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS first_word,
        unnest([array_to_string(words[i : i + width - 1], ' ')
            FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM patterns) ON width <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS place
    FROM windows JOIN patterns USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
