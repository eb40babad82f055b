WITH fetches AS (FROM {{judged_fetches}}), runs AS (
    SELECT board, run_date,
        last(markup ORDER BY fetched_at, fetch_id) FILTER (usable AND page_no = 1) AS first_page,
        regexp_extract(first_page, '(?i)<ul\s[^>]*\bipsPagination\b[^>]*>') AS paginator,
        TRY_CAST(regexp_extract(paginator, '(?i)\sdata-pages\s*=\s*["'']?(\d+)["''\s>]', 1) AS INT)
            AS page_count
    FROM fetches
    GROUP BY board, run_date
), needed AS (
    SELECT board, run_date, page_count, unnest(range(1, greatest(page_count, 2)))::INT AS page_no
    FROM runs
)
SELECT board, run_date, page_no, page_count,
    'https://ranks.example/boards/' || board || '/'
        || if(page_no > 1, 'page/' || page_no || '/', '') AS url,
    count(fetch_id) AS attempts,
    CASE bool_or(usable) WHEN true THEN 'landed' WHEN false THEN 'broken' ELSE 'missing' END
        AS page_state
FROM needed
LEFT JOIN fetches USING (board, run_date, page_no)
GROUP BY board, run_date, page_no, page_count
