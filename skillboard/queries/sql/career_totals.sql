WITH careers AS (
    SELECT nickname, count(*) AS months_played, min(periodo) AS first_month,
        max(periodo) AS last_month,
        sum(coalesce(points, 0))::BIGINT AS points,
        sum(coalesce(games_won, 0))::BIGINT AS games_won,
        sum(coalesce(kills, 0))::BIGINT AS kills,
        sum(coalesce(assists, 0))::BIGINT AS assists,
        sum(coalesce(deaths, 0))::BIGINT AS deaths,
        sum(coalesce(play_minutes, 0))::BIGINT AS play_minutes
    FROM {{closing_snapshots}}
    GROUP BY nickname
), best AS (
    SELECT nickname, score AS best_score, periodo AS best_month
    FROM {{monthly_leaderboards}}
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nickname ORDER BY score DESC, periodo) = 1
)
SELECT careers.*, (kills + assists) / nullif(deaths, 0) AS career_kda, best_score, best_month
FROM careers
LEFT JOIN best USING (nickname)
