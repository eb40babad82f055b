"""Generic, skew-tolerant distributed operators with no leaderboard-specific logic."""
