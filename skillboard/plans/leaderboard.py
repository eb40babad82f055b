"""Published outputs of a ranking run: leaderboard, history, average hours and the final table.

A shared nickname can have any number of rows on its latest date, and all are included. To avoid
sending them to a single task, players are aggregated first and joined back with `skew_join`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillboard.functions.metrics import (
    count_distinct_days,
    mean_interval_hours,
    rates,
    whole_hours,
)
from skillboard.operators.joins import skew_join
from skillboard.operators.ranking import Ranking
from skillboard.plans.snapshots import (
    filter_month_range,
    filter_named_players,
    with_scores,
)
from skillboard.rules import MIN_HOURS, STANDARD_WEIGHTS, RankingRun, ScoreWeights
from skillboard.schemas import AVERAGE_HOURS, HISTORY_COLUMNS, LEADERBOARD
from skillboard.sources.scratch import checkpoint_with_count

_PLAYER_DAY_KEY = ("nickname", "fecha_proceso")
# Output column -> source metric, published with two decimal places.
_OUTPUT_METRICS = {
    "partidas_ganadas_por_hora": "wins_per_hour",
    "puntos_por_minuto": "points_per_minute",
    "kills_por_minuto": "kills_per_minute",
    "dps": "dps",
    "efectividad_disparos": "shot_acc_ratio",
    "efectividad_headshots": "headshot_acc_ratio",
}
_SCORE_DECIMALS = 3


def qualified_players(snapshots: DataFrame, run: RankingRun) -> DataFrame:
    """Return players who meet the minimum hours in the run's month, with their qualifying date."""
    players = _aggregate_qualified_players(snapshots, run)
    return players.select("nickname", "qualified_on", "max_hours", "snapshot_days")


def compute_average_interval_hours(snapshots: DataFrame, run: RankingRun) -> DataFrame:
    """Compute each qualified player's mean hours played between snapshots in the run's month."""
    return _aggregate_qualified_players(snapshots, run).select(
        _output_name_column(), AVERAGE_HOURS
    )


def build_monthly_history(snapshots: DataFrame, run: RankingRun) -> DataFrame:
    """Pivot each qualified player's month-end metrics for recent active months into columns."""
    players = _with_history(
        _aggregate_qualified_players(snapshots, run), snapshots, run
    )
    return players.select(_output_name_column(), *HISTORY_COLUMNS)


def build_current_leaderboard(snapshots: DataFrame, run: RankingRun) -> DataFrame:
    """Rank qualified players by skill score, including every row from their latest date."""
    return rank_snapshots(
        _join_latest_scores(
            snapshots, _aggregate_qualified_players(snapshots, run), run
        )
    )


def final_rows(snapshots: DataFrame, run: RankingRun) -> DataFrame:
    """Return the leaderboard in position order, with each player's average hours and history."""
    players = _with_history(
        _aggregate_qualified_players(snapshots, run), snapshots, run
    )
    latest_scores = _join_latest_scores(snapshots, players, run, players.count())
    return rank_snapshots(
        latest_scores, carried=[AVERAGE_HOURS, *HISTORY_COLUMNS], in_order=True
    )


def rank_snapshots(
    scored_snapshots: DataFrame, carried: Sequence[str] = (), in_order: bool = False
) -> DataFrame:
    """Rank rows from `with_scores` by unrounded score and project to the leaderboard schema."""
    entries = scored_snapshots.select(
        _output_name_column(),
        *(F.round(metric, 2).alias(name) for name, metric in _OUTPUT_METRICS.items()),
        "kda",
        "score",
        "fecha_proceso",
        *carried,
    )
    ranking = Ranking(entries, "score", newest_date=F.max("fecha_proceso"))
    latest_date = F.lit(ranking.measured["newest_date"]).cast("long")
    return (
        ranking.positions(in_order=in_order)
        .select("*", _output_score_column(), latest_date.alias("fecha_actualizacion"))
        .select(*LEADERBOARD.names, *carried)
    )


def replay_leaderboards(
    snapshots: DataFrame,
    board_dates: Sequence[int],
    min_hours: int = MIN_HOURS,
    weights: ScoreWeights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Rebuild the leaderboard as of each date in `board_dates` (YYYYMMDD) in a single pass.

    Once a player qualifies, each snapshot is valid from its own date until the player's next
    snapshot or the end of the month.
    """
    months = [date_key // 100 for date_key in board_dates]
    named_snapshots = filter_named_players(
        filter_month_range(
            snapshots, min(months, default=None), max(months, default=None)
        )
    )
    month_window = Window.partitionBy("nickname", "periodo").orderBy("fecha_proceso")
    month_end = F.col("periodo") * 100 + 31
    validity_ranges = (
        named_snapshots.groupBy(*_PLAYER_DAY_KEY, "periodo")
        .agg(F.max(whole_hours()).alias("hours"))
        .select(
            *_PLAYER_DAY_KEY,
            (F.max("hours").over(month_window) >= min_hours).alias("qualified"),
            F.coalesce(F.lead("fecha_proceso").over(month_window) - 1, month_end).alias(
                "stands_until"
            ),
        )
        .filter("qualified")
    )
    scores = with_scores(named_snapshots, weights).select(
        *_PLAYER_DAY_KEY, "score", _output_score_column()
    )
    entries = (
        skew_join(scores, validity_ranges, _PLAYER_DAY_KEY)
        .select(
            F.explode(F.sequence("fecha_proceso", "stands_until")).alias("board_date"),
            _output_name_column(),
            F.col("fecha_proceso").alias("source_date"),
            "score",
            "calificacion",
        )
        .filter(F.col("board_date").isin(*board_dates))
    )
    boards = Ranking(entries, "score", ["board_date"]).positions()
    return boards.select(
        "board_date", "nombre_jugador", "source_date", "position", "calificacion"
    )


def _output_name_column() -> Column:
    return F.col("nickname").alias("nombre_jugador")


def _output_score_column() -> Column:
    return F.round("score", _SCORE_DECIMALS).alias("calificacion")


def _aggregate_qualified_players(snapshots: DataFrame, run: RankingRun) -> DataFrame:
    """Aggregate snapshots per qualified player in one pass; Spark prunes unused aggregates."""
    is_run_month = F.col("periodo") == run.month
    hours = F.when(is_run_month, whole_hours())
    return (
        filter_named_players(filter_month_range(snapshots, first=run.month))
        .groupBy("nickname")
        .agg(
            F.min(F.when(hours >= run.min_hours, F.col("fecha_proceso"))).alias(
                "qualified_on"
            ),
            F.max(hours).alias("max_hours"),
            count_distinct_days(is_run_month).alias("snapshot_days"),
            F.max("fecha_proceso").alias("latest_date"),
            mean_interval_hours(is_run_month).alias(AVERAGE_HOURS),
        )
        .filter(F.col("max_hours") >= run.min_hours)
    )


def _join_latest_scores(
    snapshots: DataFrame,
    players: DataFrame,
    run: RankingRun,
    player_count: int | None = None,
) -> DataFrame:
    """Join each player to the metrics of every snapshot on their latest date."""
    recent_snapshots = with_scores(
        filter_named_players(filter_month_range(snapshots, first=run.month)),
        run.weights,
    )
    scores = recent_snapshots.select(
        *_PLAYER_DAY_KEY, *_OUTPUT_METRICS.values(), "kda", "score"
    )
    player_lookup = players.withColumnRenamed("latest_date", "fecha_proceso")
    return skew_join(scores, player_lookup, _PLAYER_DAY_KEY, lookup_count=player_count)


def _with_history(
    players: DataFrame, snapshots: DataFrame, run: RankingRun
) -> DataFrame:
    """Add the history columns, summing rows on the same month-end date and filling nulls with 0.

    The month-end dates of `players` are computed first so that few other rows are shuffled.
    """
    months = run.history_months
    history_snapshots = filter_named_players(
        filter_month_range(snapshots, min(months), max(months))
    )
    metrics = history_snapshots.select(
        *_PLAYER_DAY_KEY,
        "kda",
        rates()["dps"].alias("dps"),
        "shot_acc_ratio",
        "headshot_acc_ratio",
    )

    def sum_metric(metric: str, recency: int) -> Column:
        total = F.sum(F.when(F.col("recency") == recency, F.col(metric)))
        return F.round(total, 2) if metric == "dps" else total

    players_with_dates, player_count = checkpoint_with_count(
        players.join(
            _get_month_end_dates(history_snapshots, months), "nickname", "left"
        )
    )
    month_end_dates = players_with_dates.select(
        "nickname", F.posexplode("dates").alias("index", "fecha_proceso")
    )
    history = (
        skew_join(
            metrics,
            month_end_dates,
            _PLAYER_DAY_KEY,
            lookup_count=player_count * len(months),
        )
        .withColumn("recency", F.col("index") + 1)
        .groupBy("nickname")
        .agg(
            *(
                sum_metric(*source).alias(name)
                for name, source in HISTORY_COLUMNS.items()
            )
        )
    )
    return (
        players_with_dates.drop("dates")
        .join(history, "nickname", "left")
        .fillna(0.0, list(HISTORY_COLUMNS))
    )


def _get_month_end_dates(snapshots: DataFrame, months: Sequence[int]) -> DataFrame:
    """Collect each player's last snapshot date per active month into `dates`, newest first."""
    last_dates = (
        F.max(F.when(F.col("periodo") == month, F.col("fecha_proceso")))
        for month in sorted(months, reverse=True)
    )
    return snapshots.groupBy("nickname").agg(
        F.array_compact(F.array(*last_dates)).alias("dates")
    )
