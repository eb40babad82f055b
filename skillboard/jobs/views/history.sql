-- Each qualified player's closing figures of their last active months, as columns.
WITH past AS (
    SELECT * FROM rated_snapshots
    WHERE periodo BETWEEN {first_history_month} AND {last_history_month}
), closing_dates AS (
    SELECT /*+ REBALANCE */
        nickname,
        max(fecha_proceso) AS fecha_proceso,
        rank() OVER (PARTITION BY nickname ORDER BY periodo DESC) AS recency
    FROM past
    GROUP BY nickname, periodo
), closings AS (
    SELECT nickname, recency, sum(kda) AS kda, sum(dps) AS dps,
        sum(shot_acc_ratio) AS shot_acc_ratio, sum(headshot_acc_ratio) AS headshot_acc_ratio
    FROM past JOIN closing_dates USING (nickname, fecha_proceso)
    GROUP BY nickname, recency
)
SELECT nickname AS nombre_jugador, {history_cells}
FROM qualified_players LEFT JOIN closings USING (nickname)
GROUP BY nickname
