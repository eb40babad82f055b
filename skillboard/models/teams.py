"""Build tournament teams from a month's scored players."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import integer_divide
from skillboard.models import exchanges
from skillboard.operators.ranking import Ranking
from skillboard.sources.scratch import checkpoint_with_metrics

# Pickle the swap code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(exchanges)

TEAM_SIZE = 5
_PAIRS_PER_BLOCK = 128
_SWAP_RESULT_SCHEMA = (
    "team_no BIGINT, nicknames ARRAY<STRING>, scores ARRAY<DOUBLE>, was_open BOOLEAN"
)


def snake_draft(players: DataFrame, team_size: int = TEAM_SIZE) -> DataFrame:
    """Assign players to teams in snake order by descending score. Leftover players are reserves."""
    team_window = (
        Window.partitionBy("team_no")
        .orderBy("pick_no")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    team_score = F.when(F.isnotnull("team_no"), F.sum("score").over(team_window))
    return _assign_draft_picks(players, team_size).withColumn("team_score", team_score)


def balanced_teams(
    players: DataFrame,
    team_size: int = TEAM_SIZE,
    tolerance: float = 0.05,
    max_improvable_fraction: float = 0.08,
) -> DataFrame:
    """Draft teams, then balance their scores by swapping players until convergence.

    Each pass ranks all teams by strength, pairs the first with the last and so on, and partitions
    the pairs round-robin into small blocks that each span the full range of strengths. Tasks
    rebalance their blocks independently. Every swap lowers the sum of squared team scores, which
    guarantees termination. Iteration stops once at most `max_improvable_fraction` of the pairs
    could reduce their gap by more than `tolerance`.
    """
    teams = (
        _assign_draft_picks(players, team_size)
        .where(F.isnotnull("team_no"))
        .groupBy("team_no")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("pick_no", "nickname", "score"))
            ).alias("seats")
        )
        .select("team_no", "seats.nickname", "seats.score")
        .toDF("team_no", "nicknames", "scores")
    )
    team_score = F.aggregate("scores", F.lit(0.0), lambda total, score: total + score)
    while True:
        ranking = Ranking(
            teams.withColumn("team_score", team_score),
            F.struct("team_score", "team_no"),
            descending=False,
        )
        teams, improvable_pairs = _swap_in_blocks(ranking, tolerance)
        if improvable_pairs <= max_improvable_fraction * (ranking.row_count // 2):
            # Return the teams from before this pass's swaps, since convergence was checked on them.
            members = F.inline(F.arrays_zip("nicknames", "scores")).alias(
                "nickname", "score"
            )
            return ranking.rows.select(members, "team_no", "team_score")


def _assign_draft_picks(players: DataFrame, team_size: int) -> DataFrame:
    sort_key = F.struct(F.negative("score").alias("weakness"), "nickname")
    ranking = Ranking(players.select("nickname", "score"), sort_key, descending=False)
    team_count = ranking.row_count // team_size
    pick_no = F.col("pick_no")
    round_no = F.col("round_no")
    pick_index = F.when(pick_no <= team_count * team_size, pick_no - 1)
    slot = pick_index % team_count
    return (
        ranking.positions("pick_no")
        .withColumn("round_no", integer_divide(pick_index, team_count).cast("int") + 1)
        .withColumn(
            "team_no", F.when(round_no % 2 == 1, slot + 1).otherwise(team_count - slot)
        )
    )


def _swap_in_blocks(ranking: Ranking, tolerance: float) -> tuple[DataFrame, int]:
    """Return the teams after one swap pass, and the number of improvable pairs before it."""
    rank = F.col("place")
    team_count = ranking.row_count
    pair_no = F.least(rank, team_count + 1 - rank)
    block_count = team_count // 2 // _PAIRS_PER_BLOCK + 1
    rebalanced, metrics = checkpoint_with_metrics(
        ranking.positions("place")
        .withColumn("block", pair_no % block_count)
        .groupBy("block")
        .applyInPandas(
            lambda block: exchanges.rebalance_teams(block, tolerance),
            _SWAP_RESULT_SCHEMA,
        ),
        open_pairs=F.count_if("was_open"),
    )
    return rebalanced.drop("was_open"), metrics["open_pairs"]
