"""The published skill ranking, its components, and the load strategies for the final table."""

from pyspark.sql import DataFrame, SparkSession

from skillboard.functions.metrics import RATES
from skillboard.jobs import publish
from skillboard.jobs.parallel import run_concurrently
from skillboard.jobs.warehouse import Warehouse
from skillboard.plans import coverage, leaderboard
from skillboard.plans.snapshots import filter_before_date, with_scores
from skillboard.queries.defaults import CURRENT_RUN, MONTH_START_RUN, YEAR_END_RUN
from skillboard.rules import RankingRun
from skillboard.sources.inputs import CUR_PLAYERS, RAW_PLAYERS


def qualified_players(
    spark: SparkSession, data_dir: str, run: RankingRun = CURRENT_RUN
) -> DataFrame:
    """List the players with enough play time this month to be ranked.

    A player qualifies once any snapshot meets the whole-hour threshold, regardless of later
    snapshots. Rates based on less play time are too noisy to rank.
    """
    return leaderboard.qualified_players(CUR_PLAYERS.read(spark, data_dir), run)


def snapshot_skill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate metrics and the skill score of every curated snapshot.

    Values are not rounded. A missing input or zero play time yields null.
    """
    return with_scores(CUR_PLAYERS.read(spark, data_dir)).select(
        "nickname", "fecha_proceso", "list_position", "play_minutes", *RATES, "score"
    )


def current_leaderboard(
    spark: SparkSession, data_dir: str, run: RankingRun = CURRENT_RUN
) -> DataFrame:
    """Rank this month's qualified players by the skill score of their latest snapshot.

    A shared nickname keeps all rows from its latest date. Ties on the unrounded score share a
    position, and null scores sort last.
    """
    return leaderboard.build_current_leaderboard(CUR_PLAYERS.read(spark, data_dir), run)


def monthly_history(
    spark: SparkSession, data_dir: str, run: RankingRun = CURRENT_RUN
) -> DataFrame:
    """Return four metrics for each qualified player's last three active months.

    Month 1 is the latest of the run's history months in which the player has rows. Multiple rows on
    a month's closing date are summed, and missing values default to 0.
    """
    return leaderboard.build_monthly_history(CUR_PLAYERS.read(spark, data_dir), run)


def avg_interval_hours(
    spark: SparkSession, data_dir: str, run: RankingRun = CURRENT_RUN
) -> DataFrame:
    """Compute each qualified player's average hours played between this month's snapshots.

    Snapshots are stored mostly on active days, so this approximates hours played per active day.
    """
    return leaderboard.compute_average_interval_hours(
        CUR_PLAYERS.read(spark, data_dir), run
    )


def run_month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run date's qualifying and history months, with and without month clamping.

    The two modes differ only late in a month, so this shows which runs have a shifted history
    window, and how many curated rows each window covers.
    """
    return coverage.run_month_bounds(
        CUR_PLAYERS.read(spark, data_dir), RAW_PLAYERS.read(spark, data_dir)
    )


def final_table_reload(
    spark: SparkSession,
    data_dir: str,
    earlier: RankingRun = MONTH_START_RUN,
    run: RankingRun = CURRENT_RUN,
) -> DataFrame:
    """Load the final table for an earlier run, then fully overwrite it with the output of `run`.

    The table is the leaderboard joined with each player's average hours and history, ordered by
    position.
    """
    warehouse = Warehouse.fresh(spark)
    for batch_df in _build_final_table_loads(
        CUR_PLAYERS.read(spark, data_dir), earlier, run
    ):
        publish.reload_final(warehouse, batch_df)
    return warehouse.final.read()


def final_table_upsert(
    spark: SparkSession,
    data_dir: str,
    earlier: RankingRun = MONTH_START_RUN,
    run: RankingRun = CURRENT_RUN,
) -> DataFrame:
    """Upsert two runs into the final table, retaining players who are absent from the later run.

    Returns one row per player. A retained row keeps its previous position and update date.
    """
    warehouse = Warehouse.fresh(spark)
    for batch_df in _build_final_table_loads(
        CUR_PLAYERS.read(spark, data_dir), earlier, run
    ):
        publish.upsert_final(warehouse, batch_df)
    return warehouse.final.read()


def final_table_from_sql_file(
    spark: SparkSession, data_dir: str, run: RankingRun = YEAR_END_RUN
) -> DataFrame:
    """Load the final table for a past run by executing a SQL file against three named views.

    The SQL can be edited without code changes. The bundled statement produces the same rows as a
    standard reload.
    """
    warehouse = Warehouse.fresh(spark)
    snapshots_df = CUR_PLAYERS.read(spark, data_dir)
    publish.reload_final_from_sql(
        warehouse, filter_before_date(snapshots_df, run.as_of), run
    )
    return warehouse.final.read()


def leaderboard_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the point-in-time leaderboard for every past daily run.

    Each snapshot date's leaderboard uses only the rows available as of that date; `source_date`
    shows how stale a player's statistics were.
    """
    warehouse = Warehouse.fresh(spark)
    publish.replay_leaderboards(warehouse, CUR_PLAYERS.read(spark, data_dir))
    return warehouse.leaderboard_history.read()


def _build_final_table_loads(
    snapshots_df: DataFrame, earlier: RankingRun, run: RankingRun
) -> list[DataFrame]:
    """Return the final table rows for `earlier`, using only data available then, and for `run`."""
    return run_concurrently(
        snapshots_df.sparkSession,
        lambda: leaderboard.final_rows(
            filter_before_date(snapshots_df, earlier.as_of), earlier
        ),
        lambda: leaderboard.final_rows(snapshots_df, run),
    )
