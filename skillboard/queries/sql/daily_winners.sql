-- One row of `snapshots` per player and date.
SELECT *
FROM snapshots
WHERE nickname IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY nickname, fecha_proceso
    ORDER BY list_position, points DESC, games_won DESC, kills DESC, assists DESC, deaths DESC,
        kda DESC, headshots DESC, hits DESC, shots DESC, shot_acc_ratio DESC,
        headshot_acc_ratio DESC, dmg_done DESC, dmg_per_hit DESC, days_played DESC,
        hours_played DESC, minutes_played DESC
) = 1
