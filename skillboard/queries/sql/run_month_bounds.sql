WITH run AS (
    SELECT strptime(stamp, '%Y%m%d')::DATE + 1 AS as_of
    FROM (
        SELECT fecha_proceso::VARCHAR AS stamp FROM cur_players
        UNION
        SELECT fecha_proceso FROM raw_players
    )
)
SELECT as_of, strftime(as_of - 1, '%Y%m')::INT AS qualifying_month, history_from, history_to,
    strftime(as_of - INTERVAL 3 MONTH, '%Y%m')::INT AS clamped_from,
    strftime(as_of - INTERVAL 1 MONTH, '%Y%m')::INT AS clamped_to,
    (
        SELECT count(*)
        FROM cur_players
        WHERE fecha_proceso // 100 BETWEEN history_from AND history_to
    ) AS history_rows
FROM {{history_bounds}}
