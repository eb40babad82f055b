WITH tiers AS (
    SELECT *, ((position - 1) * 10 // count(*) OVER (PARTITION BY periodo) + 1)::INT AS tier
    FROM {{monthly_leaderboards}}
    WHERE score IS NOT NULL
)
SELECT periodo, tier, count(*) AS players, min(score) AS min_score, max(score) AS max_score,
    avg(kda) AS mean_kda, avg(shot_acc_ratio) AS mean_accuracy,
    avg(play_minutes / 60) AS mean_hours
FROM tiers
GROUP BY periodo, tier
