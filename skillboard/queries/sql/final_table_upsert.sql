WITH first_load AS (
    WITH run AS (SELECT DATE '2025-03-01' AS as_of),
        snapshots AS (FROM cur_players WHERE fecha_proceso < 20250301)
    FROM {{final_rows}}
), loads AS (
    SELECT 1 AS load_no, * FROM first_load
    UNION ALL
    SELECT 2, * FROM {{final_table_reload}}
)
SELECT * EXCLUDE (load_no)
FROM loads
QUALIFY row_number() OVER (
    PARTITION BY nombre_jugador
    ORDER BY load_no DESC, position DESC, partidas_ganadas_por_hora DESC, puntos_por_minuto DESC,
        kills_por_minuto DESC, kda DESC, dps DESC, efectividad_disparos DESC,
        efectividad_headshots DESC
) = 1
