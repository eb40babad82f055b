-- The curated input with its metrics.
WITH snapshots AS (FROM cur_players)
FROM {{snapshot_metrics}}
