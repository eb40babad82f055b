WITH terms AS (
    SELECT nickname, term, value,
        quantile_disc(value, 0.5) OVER (PARTITION BY term) AS median,
        CASE term WHEN 'headshot_acc_ratio' THEN 3 WHEN 'kda' THEN 10 WHEN 'dps' THEN 1 ELSE 0.5 END
            AS weight
    FROM {{monthly_leaderboards}}
    UNPIVOT (value FOR term IN (shot_acc_ratio, headshot_acc_ratio, kda, dps, points_per_minute,
        kills_per_minute))
    WHERE periodo = 202503 AND score IS NOT NULL
)
SELECT nickname, term, value * weight / 10 AS contribution,
    median * weight / 10 AS median_contribution, value > median AS above_median
FROM terms
