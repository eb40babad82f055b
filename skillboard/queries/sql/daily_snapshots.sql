-- One curated row per player and date, with its month, day and metrics.
WITH snapshots AS (FROM {{curated_metrics}})
FROM {{daily_winners}}
