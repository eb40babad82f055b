SELECT board, fetched_at::DATE AS fetch_date, hour(fetched_at)::INT AS fetch_hour,
    count(*) AS fetches,
    count(*) FILTER (http_status IS NULL OR http_status != 200) AS failed,
    count(*) FILTER (http_status = 200 AND NOT usable) AS broken,
    count(*) FILTER (fetched_at::DATE > run_date) AS late,
    count(*) FILTER (page_no = 1 AND NOT usable) AS first_page_failures
FROM {{judged_fetches}}
GROUP BY ALL
