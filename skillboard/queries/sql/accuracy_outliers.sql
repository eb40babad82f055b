WITH centred AS (
    SELECT periodo, metric, nickname, metric_value,
        quantile_disc(metric_value, 0.5) OVER (PARTITION BY periodo, metric) AS month_median
    FROM {{monthly_leaderboards}}
    UNPIVOT (metric_value FOR metric IN (shot_acc_ratio, headshot_acc_ratio, kda, dps))
)
SELECT *,
    quantile_disc(abs(metric_value - month_median), 0.5) OVER (PARTITION BY periodo, metric)
        AS month_mad,
    0.6745 * (metric_value - month_median) / nullif(month_mad, 0) AS robust_z
FROM centred
QUALIFY robust_z > 3.5
