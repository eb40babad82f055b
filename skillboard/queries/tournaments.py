"""Queries for tournament organizers: balanced teams, substitutes, forecasts and suspect accounts."""

from pyspark.sql import DataFrame, SparkSession

from skillboard.models import dropout, scores, styles, suspects, teams
from skillboard.operators.partitioning import repartition_small_scan
from skillboard.plans import boards
from skillboard.plans.listings import extract_all_landed_rows
from skillboard.plans.monthly import (
    get_monthly_qualified_players,
    get_scored_players_for_month,
)
from skillboard.plans.pages import parse_pages
from skillboard.plans.snapshots import filter_month_range
from skillboard.queries.defaults import CURRENT_MONTH
from skillboard.rules import shift_month
from skillboard.sources.inputs import BOARD_PAGES, CUR_PLAYERS
from skillboard.sources.scratch import checkpoint


def team_snake_draft(
    spark: SparkSession, data_dir: str, month: int = CURRENT_MONTH
) -> DataFrame:
    """Form teams of five from the month's ranking using a snake draft.

    The pick order reverses after each round, which balances the teams. Up to four of the
    lowest-ranked players are left as reserves.
    """
    return teams.snake_draft(
        get_scored_players_for_month(CUR_PLAYERS.read(spark, data_dir), month)
    )


def balanced_teams(
    spark: SparkSession, data_dir: str, month: int = CURRENT_MONTH
) -> DataFrame:
    """Rebalance the drafted teams by swapping players until the teams are close in strength.

    The result is deterministic and never less balanced than the draft.
    """
    return teams.balanced_teams(
        get_scored_players_for_month(CUR_PLAYERS.read(spark, data_dir), month)
    )


def similar_players(
    spark: SparkSession, data_dir: str, month: int = CURRENT_MONTH
) -> DataFrame:
    """Find each ranked player's five nearest neighbors by play style.

    They make good substitutes or opponents. Similarity is measured by the distance between
    percentiles in KDA, accuracy, headshots and pace.
    """
    return styles.similar_players(
        get_scored_players_for_month(CUR_PLAYERS.read(spark, data_dir), month)
    )


def play_style_clusters(
    spark: SparkSession, data_dir: str, month: int = CURRENT_MONTH
) -> DataFrame:
    """Cluster the ranked players into four play styles, so that teams can mix roles.

    The features are percentiles in KDA, accuracy, headshots and pace. Clusters are numbered in
    descending order of size.
    """
    return styles.play_styles(
        get_scored_players_for_month(CUR_PLAYERS.read(spark, data_dir), month)
    )


def board_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the game servers by typical player skill, to allocate tournament slots.

    Returns one row per board and snapshot date with qualified players. Uses every page with a valid
    fetch, including last pages and single-page boards.
    """
    pages_df = checkpoint(
        parse_pages(repartition_small_scan(BOARD_PAGES.read(spark, data_dir)))
    )
    return boards.board_strength(extract_all_landed_rows(pages_df))


def score_weight_fit(
    spark: SparkSession, data_dir: str, month: int = CURRENT_MONTH
) -> DataFrame:
    """Fit the score weights that best explain wins, training on the months before `month`.

    Runs a least-squares regression of wins per hour on the score terms and reports each fitted
    weight alongside the current one.
    """
    prior_months_df = filter_month_range(
        CUR_PLAYERS.read(spark, data_dir), last=shift_month(month, -1)
    )
    return scores.fitted_score_weights(get_monthly_qualified_players(prior_months_df))


def next_month_score_forecast(
    spark: SparkSession, data_dir: str, month: int = CURRENT_MONTH
) -> DataFrame:
    """Forecast the scores for `month` using only data available at the start of that month.

    Useful for seeding a tournament in advance. `actual_score` holds the observed score.
    """
    return scores.score_forecast(
        CUR_PLAYERS.read(spark, data_dir), shift_month(month, -1)
    )


def dropout_prediction(
    spark: SparkSession, data_dir: str, month: int = CURRENT_MONTH
) -> DataFrame:
    """Predict churn for the latest player cohort whose outcome is known in `month`.

    The cohort is the players from two months earlier. `dropped_out` shows whether they were
    actually inactive in the intervening month.
    """
    return dropout.dropout_probabilities(
        CUR_PLAYERS.read(spark, data_dir), shift_month(month, -2)
    )


def suspect_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by how anomalous their daily gains are, to screen for cheaters and bots.

    A high rank warrants a review but is not proof. See `models.suspects` for column definitions.
    """
    return suspects.suspect_accounts(CUR_PLAYERS.read(spark, data_dir))
