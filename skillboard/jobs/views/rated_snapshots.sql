-- The curated rows that belong to a player, with their rates and skill score.
SELECT *,
    days_played * 24 + hours_played AS whole_hours,
    whole_hours * 60 + minutes_played AS play_minutes,
    try_divide(games_won, minutes_played / 60 + hours_played + days_played * 24) AS wins_per_hour,
    try_divide(points, play_minutes) AS points_per_minute,
    try_divide(kills, play_minutes) AS kills_per_minute,
    try_divide(dmg_done, play_minutes * 60D) AS dps,
    {score} AS score
FROM curated
WHERE nickname IS NOT NULL
