WITH run AS (SELECT DATE '2024-12-31' AS as_of),
    snapshots AS (FROM cur_players WHERE fecha_proceso < 20241231)
FROM {{final_rows}}
