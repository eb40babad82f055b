"""Game server comparisons. Only the landed pages record which board a player is listed on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import integer_divide
from skillboard.functions.metrics import whole_hours
from skillboard.operators.grouping import arg_max
from skillboard.operators.ranking import Ranking
from skillboard.plans.curation import cast_raw_rows
from skillboard.plans.monthly import filter_scored_players
from skillboard.plans.snapshots import (
    filter_named_players,
    get_latest_snapshots,
    with_scores,
)
from skillboard.rules import MIN_HOURS

_LISTING_KEY = ("board", "fecha_proceso")


def board_strength(landed_rows: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Rank each day's boards by the median skill score of their qualified players.

    `landed_rows` is the output of `listings.extract_all_landed_rows`. Players are deduplicated per
    board and day to their highest listed row, which counts only if it meets `min_hours` and has a
    score. Even-sized groups use the lower median.
    """
    rows = filter_named_players(cast_raw_rows(landed_rows, carried=["board"]))
    qualified = get_latest_snapshots(rows, ["nickname", *_LISTING_KEY]).filter(
        whole_hours() >= min_hours
    )
    players = filter_scored_players(with_scores(qualified)).select(
        *_LISTING_KEY, "nickname", "score"
    )

    in_upper_half = F.col("rows_ahead") <= integer_divide(F.col("field_size"), 2)
    board_stats = (
        Ranking(players, "score", _LISTING_KEY)
        .standings()
        .groupBy(*_LISTING_KEY)
        .agg(
            F.count("*").alias("players"),
            F.min(F.when(in_upper_half, F.col("score"))).alias("median_score"),
            F.max("score").alias("best_score"),
            arg_max("nickname", "score").alias("best_player"),
        )
    )
    return Ranking(board_stats, "median_score", ["fecha_proceso"]).positions(
        "board_position"
    )
