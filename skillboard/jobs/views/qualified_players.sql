-- The players with enough hours in the month. In the sum of their intervals, all whole hours cancel
-- but the last. Rebalancing lets adaptive execution split a shared nickname in later joins.
SELECT /*+ REBALANCE */
    nickname,
    max(fecha_proceso) AS latest_date,
    try_divide(
        max_by(whole_hours, fecha_proceso * 100000 + whole_hours) FILTER (WHERE periodo = {month})
            + count_if(periodo = {month} AND minutes_played > 30),
        count_if(periodo = {month})
    ) AS interval_hours
FROM rated_snapshots
WHERE periodo >= {month}
GROUP BY nickname
HAVING bool_or(periodo = {month} AND whole_hours >= {min_hours})
