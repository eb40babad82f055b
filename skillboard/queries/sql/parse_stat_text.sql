SELECT * EXCLUDE (days_played, hours_played, minutes_played)
FROM {{typed_raw_rows}}
