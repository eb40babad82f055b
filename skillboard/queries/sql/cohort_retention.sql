WITH metrics AS (FROM {{curated_metrics}}), members AS (
    SELECT *, min(date_trunc('month', day)) OVER (PARTITION BY nickname) AS cohort
    FROM metrics
    WHERE nickname IS NOT NULL
), grid AS (
    SELECT cohort, count(DISTINCT nickname) AS cohort_size,
        unnest(generate_series(cohort, (SELECT max(day) FROM metrics), INTERVAL 1 MONTH)) AS month
    FROM members
    GROUP BY cohort
)
SELECT strftime(grid.cohort, '%Y%m')::INT AS cohort_month,
    strftime(month, '%Y%m')::INT AS periodo,
    date_diff('month', grid.cohort, month)::INT AS months_since,
    cohort_size,
    count(DISTINCT nickname) AS active_players,
    count(DISTINCT nickname) FILTER (whole_hours >= 5) AS qualified_count,
    active_players / cohort_size AS retention
FROM grid
LEFT JOIN members ON members.cohort = grid.cohort AND date_trunc('month', day) = month
GROUP BY grid.cohort, month, cohort_size
