-- All rows in `snapshots`, with metrics, of the players who qualify for the `run`.
WITH metrics AS (FROM {{snapshot_metrics}})
SELECT *
FROM metrics
WHERE nickname IN (
    SELECT nickname
    FROM metrics
    WHERE whole_hours >= 5 AND periodo = (SELECT strftime(as_of - 1, '%Y%m')::INT FROM run)
)
