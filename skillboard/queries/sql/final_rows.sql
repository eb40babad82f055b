-- The final table of `snapshots` for the `run`.
FROM {{leaderboard_rows}}
JOIN {{average_hours_rows}} USING (nombre_jugador)
JOIN {{history_rows}} USING (nombre_jugador)
