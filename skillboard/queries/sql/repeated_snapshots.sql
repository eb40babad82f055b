SELECT nickname, fecha_proceso, count(*) AS row_count,
    count(DISTINCT row(*COLUMNS(*))) AS distinct_rows,
    count(DISTINCT row(*COLUMNS(* EXCLUDE (list_position)))) AS distinct_stats,
    CASE WHEN distinct_rows = 1 THEN 'copy' WHEN distinct_stats = 1 THEN 'page_border'
        ELSE 'shared_name' END AS cause
FROM cur_players
WHERE nickname IS NOT NULL
GROUP BY nickname, fecha_proceso
HAVING row_count > 1
