-- Each qualified player's mean hours between the snapshots of the month.
SELECT nickname AS nombre_jugador, round(interval_hours, 2) AS avg_horas_jugadas_ult_mes
FROM qualified_players
