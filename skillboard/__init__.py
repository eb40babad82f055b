"""Skill rankings and player analytics from daily leaderboard snapshots, built on Spark."""

from skillboard.rules import RankingRun, ScoreWeights

__all__ = ["RankingRun", "ScoreWeights"]
