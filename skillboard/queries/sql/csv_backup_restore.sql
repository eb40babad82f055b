FROM {{backup_rows}}
ANTI JOIN raw_players USING (fecha_proceso)
