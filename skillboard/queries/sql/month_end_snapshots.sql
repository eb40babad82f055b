SELECT periodo,
    * EXCLUDE (periodo, day, whole_hours, play_minutes, wins_per_hour, points_per_minute,
        kills_per_minute, dps, score, qualified),
    (row_number() OVER (PARTITION BY nickname ORDER BY periodo DESC))::INT AS recency,
    qualified
FROM {{closing_snapshots}}
