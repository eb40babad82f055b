WITH snapshots AS (FROM cur_players UNION ALL FROM {{typed_raw_rows}})
SELECT *
FROM {{daily_winners}}
QUALIFY fecha_proceso = max(fecha_proceso) OVER (PARTITION BY nickname)
