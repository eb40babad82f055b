FROM {{current_leaderboard}}
