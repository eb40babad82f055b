"""Player similarity and play-style clustering, based on percentiles of four gameplay metrics."""

from pyspark.sql import DataFrame

from skillboard.operators.clustering import k_means
from skillboard.operators.neighbours import nearest_neighbours
from skillboard.plans.monthly import player_percentiles

PROFILE_COLUMNS = ("kda_pct", "accuracy_pct", "headshot_pct", "pace_pct")


def similar_players(scored: DataFrame, neighbours: int = 5) -> DataFrame:
    """Find each player's nearest neighbours by profile among a month's scored players."""
    return nearest_neighbours(
        _build_profiles(scored), "nickname", PROFILE_COLUMNS, neighbours
    )


def play_styles(scored: DataFrame, style_count: int = 4) -> DataFrame:
    """Cluster a month's scored players by profile; style 1 is the largest cluster."""
    return k_means(
        _build_profiles(scored), PROFILE_COLUMNS, style_count
    ).withColumnRenamed("cluster_no", "style_no")


def _build_profiles(scored: DataFrame) -> DataFrame:
    return player_percentiles(scored, PROFILE_COLUMNS).drop("periodo")
