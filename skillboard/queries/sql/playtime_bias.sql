WITH ranks AS (
    SELECT periodo,
        rank() OVER (PARTITION BY periodo ORDER BY play_minutes)
            + (count(*) OVER (PARTITION BY periodo, play_minutes) - 1) / 2 AS by_time,
        rank() OVER (PARTITION BY periodo ORDER BY points)
            + (count(*) OVER (PARTITION BY periodo, points) - 1) / 2 AS by_points,
        rank() OVER (PARTITION BY periodo ORDER BY score)
            + (count(*) OVER (PARTITION BY periodo, score) - 1) / 2 AS by_score
    FROM {{monthly_leaderboards}}
    WHERE score IS NOT NULL
)
SELECT periodo, count(*) AS players,
    nullif(corr(by_time, by_points), 'NaN') AS time_points_corr,
    nullif(corr(by_time, by_score), 'NaN') AS time_score_corr,
    nullif(corr(by_points, by_score), 'NaN') AS points_score_corr
FROM ranks
GROUP BY periodo
