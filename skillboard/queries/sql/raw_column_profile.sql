WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY fecha_proceso, column_name, value) AS uses
    FROM raw_players
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (fecha_proceso))))
)
SELECT fecha_proceso, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length, first(value ORDER BY uses DESC, value) AS top_value,
    max(uses) AS top_count
FROM cells
GROUP BY fecha_proceso, column_name
