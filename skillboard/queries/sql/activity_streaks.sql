WITH days AS (
    SELECT nickname, day, day - (row_number() OVER (PARTITION BY nickname ORDER BY day))::INT AS run
    FROM (SELECT DISTINCT nickname, day FROM {{curated_metrics}} WHERE nickname IS NOT NULL)
), streaks AS (
    SELECT nickname, min(day) AS started, count(*) AS length,
        min(day) - lag(max(day)) OVER (PARTITION BY nickname ORDER BY run) - 1 AS days_off
    FROM days
    GROUP BY nickname, run
)
SELECT nickname, sum(length)::BIGINT AS active_days, count(*) AS streak_count,
    max(length) AS longest_streak, first(started ORDER BY length DESC, started) AS streak_start,
    coalesce(max(days_off), 0) AS longest_break
FROM streaks
GROUP BY nickname
