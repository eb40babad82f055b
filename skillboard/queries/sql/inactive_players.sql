WITH players AS (
    SELECT nickname, if(bool_or(periodo = 202503), 'under_hours', 'absent') AS reason,
        max(fecha_proceso) AS last_seen, (DATE '2025-03-19' - max(day))::INT AS days_since
    FROM {{curated_metrics}}
    WHERE nickname IS NOT NULL
    GROUP BY nickname
), last_ranked AS (
    SELECT nickname, max(periodo) AS last_ranked_month, arg_max(position, periodo) AS last_position
    FROM {{monthly_leaderboards}}
    GROUP BY nickname
)
FROM players
LEFT JOIN last_ranked USING (nickname)
ANTI JOIN {{qualified_players}} USING (nickname)
