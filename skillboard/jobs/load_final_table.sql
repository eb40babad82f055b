-- The rows of the final table, from the views current_month, hjum and history.
-- The parameter :as_of holds the day of the run.
WITH per_player AS (
    -- One row per player. Rebalancing gives the join below a plain shuffle on both sides,
    -- which lets adaptive execution split the leaderboard rows of a widely shared nickname.
    SELECT /*+ REBALANCE */ *
    FROM hjum
    JOIN history USING (nombre_jugador)
)
SELECT current_month.*, per_player.* EXCEPT (nombre_jugador)
FROM current_month
JOIN per_player ON current_month.nombre_jugador = per_player.nombre_jugador
