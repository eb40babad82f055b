"""Skill score diagnostics: play time bias, per-term breakdown and sensitivity analysis."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import clamp
from skillboard.functions.literals import map_lookup
from skillboard.functions.metrics import skill_score
from skillboard.operators.ranking import Ranking, rank_columns
from skillboard.plans.curation import cast_raw_rows
from skillboard.plans.monthly import (
    get_monthly_qualified_players,
    filter_scored_players,
)
from skillboard.rules import SCORE_DIVISOR, SCORE_TERMS, STANDARD_WEIGHTS, ScoreWeights

WEIGHT_SETS = {
    "standard": STANDARD_WEIGHTS,
    "four_terms": ScoreWeights(points_per_minute=0, kills_per_minute=0),
    "aim": ScoreWeights(shot_acc_ratio=1, headshot_acc_ratio=6),
    "pace": ScoreWeights(dps=2, points_per_minute=1, kills_per_minute=1),
}


def compare_points_and_skill_ranks(players: DataFrame) -> DataFrame:
    """Compare the ranking by total points, which rewards play time, with the skill ranking."""
    metrics = players.select("periodo", "nickname", "play_minutes", "points", "score")
    return (
        rank_columns(metrics, ["points", "score"], ["periodo"])
        .withColumnsRenamed({"points": "points_position", "score": "skill_position"})
        .withColumn("places_gained", F.col("points_position") - F.col("skill_position"))
    )


def compute_playtime_bias(players: DataFrame) -> DataFrame:
    """Compute monthly Spearman correlations between play time, points and score."""
    columns = ["play_minutes", "points", "score"]
    metrics = filter_scored_players(players).select("periodo", "nickname", *columns)
    # Tied values get their average rank; subtracting the overall mean rank centres it on zero.
    centred_rank = F.col("rows_ahead") + (F.col("rows_tied") - F.col("field_size")) / 2

    def compute_correlation(left_column: str, right_column: str) -> Column:
        a, b = F.col(left_column), F.col(right_column)
        return clamp(
            F.try_divide(F.sum(a * b), F.sqrt(F.sum(a * a) * F.sum(b * b))), -1.0, 1.0
        )

    return (
        rank_columns(metrics, columns, ["periodo"], centred_rank)
        .groupBy("periodo")
        .agg(
            F.count("*").alias("players"),
            compute_correlation("play_minutes", "points").alias("time_points_corr"),
            compute_correlation("play_minutes", "score").alias("time_score_corr"),
            compute_correlation("points", "score").alias("points_score_corr"),
        )
    )


def compute_score_breakdown(
    players: DataFrame, weights: ScoreWeights = STANDARD_WEIGHTS
) -> DataFrame:
    """Break each score down into its six weighted terms and compare each with its median.

    `players` is the output of `get_scored_players_for_month`.
    """
    term_ranking = Ranking(
        players.unpivot("nickname", SCORE_TERMS, "term", "value"), "value", ["term"]
    )
    weight = map_lookup(weights._asdict(), F.col("term"), "double")
    value, median = F.col("value"), F.col("median")
    return term_ranking.rows.join(F.broadcast(term_ranking.medians()), "term").select(
        "nickname",
        "term",
        (value * weight / SCORE_DIVISOR).alias("contribution"),
        (median * weight / SCORE_DIVISOR).alias("median_contribution"),
        (value > median).alias("above_median"),
    )


def compute_weight_sensitivity(
    players: DataFrame, weight_sets: Mapping[str, ScoreWeights] = WEIGHT_SETS
) -> DataFrame:
    """Rank players under each weight set and compare with their rank under the standard weights.

    `players` is the output of `get_scored_players_for_month`.
    """
    distinct_weights = dict.fromkeys([STANDARD_WEIGHTS, *weight_sets.values()])
    scores = {weights: skill_score(weights) for weights in distinct_weights}
    position_columns = {
        weights: f"position_{index}" for index, weights in enumerate(distinct_weights)
    }
    scored_players = players.select(
        "nickname",
        *SCORE_TERMS,
        *(scores[weights].alias(position_columns[weights]) for weights in scores),
    )
    standard_position = F.col(position_columns[STANDARD_WEIGHTS])
    result_structs = (
        F.struct(
            F.lit(name).alias("weight_set"),
            "nickname",
            scores[weights].alias("score"),
            F.col(position_columns[weights]).alias("position"),
            (standard_position - F.col(position_columns[weights])).alias(
                "places_gained"
            ),
        )
        for name, weights in weight_sets.items()
    )
    return rank_columns(scored_players, list(position_columns.values()), []).select(
        F.inline(F.array(*result_structs))
    )


def compute_parse_error_impact(raw: DataFrame) -> DataFrame:
    """Compare monthly rankings under standard and corrected (`careful`) parsing of raw rows.

    A play time parsed too low inflates every rate metric. Position and score are null for a
    parsing mode in which the player does not qualify.
    """
    is_corrected = F.col("is_careful")
    standard_scores, corrected_scores = (
        get_monthly_qualified_players(cast_raw_rows(raw, careful=use_corrected)).select(
            "periodo", "nickname", "score", F.lit(use_corrected).alias("is_careful")
        )
        for use_corrected in (False, True)
    )
    aggregates = (
        F.max(F.when(condition, F.col(metric))).alias(f"{mode}_{metric}")
        for mode, condition in (("standard", ~is_corrected), ("careful", is_corrected))
        for metric in ("position", "score")
    )
    return (
        Ranking(
            standard_scores.union(corrected_scores), "score", ["periodo", "is_careful"]
        )
        .positions()
        .groupBy("periodo", "nickname")
        .agg(*aggregates)
        .withColumn(
            "places_gained", F.col("standard_position") - F.col("careful_position")
        )
    )
