SELECT periodo, nickname, play_minutes,
    rank() OVER (PARTITION BY periodo ORDER BY points DESC NULLS LAST) AS points_position,
    position AS skill_position,
    points_position - position AS places_gained
FROM {{monthly_leaderboards}}
