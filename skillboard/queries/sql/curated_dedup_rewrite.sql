SELECT min(list_position) AS list_position, * EXCLUDE (list_position),
    (fecha_proceso // 100)::INT AS periodo, count(*) AS copies
FROM cur_players
GROUP BY ALL
