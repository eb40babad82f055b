WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 7)) AS first_word,
        unnest([array_to_string(words[i : i + 7], ' ')
            FOR i IN generate_series(1, len(words) - 7)]) AS passage
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(first_word, first_word + 8)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1))
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words,
        regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len(line_words) > 0
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised)
        > greatest(5, 0.01 * count(DISTINCT doc_id) OVER (PARTITION BY source)) AS boilerplate
    FROM lines
), line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS copies,
        sum(len(line_words)) FILTER (NOT boilerplate) AS own_words
    FROM counted GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(copies, 0) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 100 * coalesce(own_words, 0) >= greatest(2000, 30 * n_words) AS kept,
    coalesce(own_words, 0)::BIGINT AS words_left
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_totals USING (doc_id)
