WITH metrics AS (FROM {{curated_metrics}}), boards AS (
    SELECT board_date, metrics.*
    FROM (SELECT DISTINCT fecha_proceso AS board_date FROM cur_players)
    JOIN metrics ON periodo = board_date // 100 AND fecha_proceso <= board_date
    WHERE nickname IS NOT NULL
    WINDOW player AS (PARTITION BY board_date, nickname)
    QUALIFY max(whole_hours) OVER player >= 5 AND fecha_proceso = max(fecha_proceso) OVER player
)
SELECT board_date, nickname AS nombre_jugador, fecha_proceso AS source_date,
    rank() OVER (PARTITION BY board_date ORDER BY score DESC NULLS LAST) AS position,
    round(score::VARCHAR::DECIMAL(38, 17), 3)::DOUBLE AS calificacion
FROM boards
