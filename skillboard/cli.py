"""Run the leaderboard jobs and queries. Every job is safe to rerun after an interruption."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillboard.jobs import curate, ingest, publish, repair
from skillboard.jobs.daily import DailyRun, recover
from skillboard.jobs.views import register_views
from skillboard.jobs.warehouse import Warehouse
from skillboard.plans.curation import cast_raw_rows
from skillboard.plans.leaderboard import final_rows
from skillboard.queries.catalog import QUERIES
from skillboard.rules import (
    MIN_HOURS,
    SCORE_TERMS,
    STANDARD_WEIGHTS,
    RankingRun,
    ScoreWeights,
    to_date_key,
)
from skillboard.session import build_session
from skillboard.sources.inputs import BACKUP_FILES
from skillboard.streaming import landing, snapshots
from skillboard.streaming.base import StreamJob

_STREAMS: dict[str, Callable[[Warehouse, Namespace], StreamJob]] = {
    "pages": lambda warehouse, _: landing.PageExtractStream(warehouse),
    "fetch-health": lambda warehouse, _: landing.FetchHealthStream(warehouse),
    "backups": lambda warehouse, _: landing.BackupIngestStream(warehouse),
    "curate": lambda warehouse, _: snapshots.CurateStream(warehouse),
    "qualification": lambda warehouse, options: snapshots.QualificationStream(
        warehouse, options.min_hours
    ),
    "interval-hours": lambda warehouse, _: snapshots.IntervalHoursStream(warehouse),
    "leaderboard": lambda warehouse, options: snapshots.LeaderboardStream(
        warehouse, _build_ranking_run(options)
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skillboard").setLevel(logging.INFO)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def _run_daily(spark: SparkSession, options: Namespace) -> None:
    """Load a run's landed pages into the backup and the raw, curated and final tables."""
    warehouse = Warehouse(spark, options.output)
    job = DailyRun(
        warehouse, options.input, _build_ranking_run(options), options.include_last_page
    )
    if options.top_up:
        job.top_up()
    else:
        job.execute()


def _recover(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing dates from backups and landed pages, and rebuild the final table."""
    warehouse = Warehouse(spark, options.output)
    recover(
        warehouse, options.input, _build_ranking_run(options), options.include_last_page
    )


def _correct(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a date's raw rows from backup files, and repair the curated and final tables."""
    warehouse = Warehouse(spark, options.output)
    files_df = BACKUP_FILES.read(spark, options.input)
    repair.correct_batch(
        warehouse, to_date_key(options.date), files_df, _build_ranking_run(options)
    )


def _ban(spark: SparkSession, options: Namespace) -> None:
    """Delete players from the backup and the tables, and exclude them from future loads."""
    repair.ban_players(
        Warehouse(spark, options.output), options.nicknames, _build_ranking_run(options)
    )


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Query raw, curated, final, current_month, history and hjum; show or save the result."""
    register_views(Warehouse(spark, options.output), _build_ranking_run(options))
    _show_or_save(spark.sql(options.statement), options)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Reload the final table from the curated table, e.g. with different ranking rules."""
    warehouse = Warehouse(spark, options.output)
    run = _build_ranking_run(options)
    curated_df = warehouse.curated.read()
    if options.statement:
        publish.reload_final_from_sql(warehouse, curated_df, run, options.statement)
    elif options.upsert:
        publish.upsert_final(warehouse, final_rows(curated_df, run))
    else:
        publish.reload_final(warehouse, final_rows(curated_df, run))


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Rebuild and store the leaderboard as of past snapshot dates."""
    warehouse = Warehouse(spark, options.output)
    board_dates = options.dates and [to_date_key(day) for day in options.dates]
    publish.replay_leaderboards(warehouse, warehouse.curated.read(), board_dates)


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Split the raw table into valid and quarantined rows, and count the validation errors."""
    warehouse = Warehouse(spark, options.output)
    errors_df = ingest.validate_raw(warehouse, warehouse.raw.read())
    errors_df.groupBy("column_name").pivot(
        "fault", ["null", "empty", "format"]
    ).count().show()


def _deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the curated table without duplicates."""
    curate.rewrite_without_copies(Warehouse(spark, options.output))


def _merge_state(spark: SparkSession, options: Namespace) -> None:
    """Merge raw batches into the state table, which holds the latest snapshot per player."""
    warehouse = Warehouse(spark, options.output)
    if not warehouse.player_state.loads():
        curate.merge_player_state(warehouse, warehouse.curated.read())
    raw_df = warehouse.raw.read()
    if options.since:
        raw_df = raw_df.filter(
            F.col("fecha_proceso") >= str(to_date_key(options.since))
        )
    curate.merge_player_state(warehouse, cast_raw_rows(raw_df))


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Process the data that has landed since the stream last ran."""
    job = _STREAMS[options.name](
        Warehouse(spark, options.output, options.keep_versions), options
    )
    job.start(options.input, options.every, options.files_per_batch).awaitTermination()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query, and show its first rows or save the full result."""
    _show_or_save(QUERIES[options.name](spark, options.input), options)


def _show_or_save(result_df: DataFrame, options: Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _build_ranking_run(options: Namespace) -> RankingRun:
    if options.run_date is None:
        raise SystemExit("This command needs --run-date.")
    weights = ScoreWeights(*options.weights)
    return RankingRun(
        options.run_date, options.min_hours, weights, options.clamp_months
    )


def _build_parser() -> ArgumentParser:
    input_args = ArgumentParser(add_help=False)
    input_args.add_argument(
        "--input", required=True, help="folder with the input tables"
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument("--output", required=True, help="the warehouse folder")
    extract_args = ArgumentParser(add_help=False)
    extract_args.add_argument(
        "--include-last-page", action="store_true", help="read boards to the end"
    )
    save_args = ArgumentParser(add_help=False)
    save_args.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the result, as Parquet"
    )
    ranking_args = _build_ranking_parser()

    parser = ArgumentParser(prog="skillboard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    daily = add_command(
        "daily", _run_daily, input_args, output_args, ranking_args, extract_args
    )
    daily.add_argument(
        "--top-up", action="store_true", help="also load pages that landed late"
    )
    add_command(
        "recover", _recover, input_args, output_args, ranking_args, extract_args
    )
    correct = add_command("correct", _correct, input_args, output_args, ranking_args)
    correct.add_argument(
        "date", type=date.fromisoformat, help="the snapshot date to correct"
    )
    add_command("ban", _ban, output_args, ranking_args).add_argument(
        "nicknames", nargs="+", help="compared exactly"
    )
    add_command("sql", _run_sql, output_args, ranking_args, save_args).add_argument(
        "statement", help="a Spark SQL query"
    )

    load_mode_group = add_command(
        "publish", _publish, output_args, ranking_args
    ).add_mutually_exclusive_group()
    load_mode_group.add_argument(
        "--upsert", action="store_true", help="keep players who dropped out"
    )
    load_mode_group.add_argument(
        "--statement", type=Path, help="file with the SQL that selects the rows"
    )

    replay = add_command("replay", _replay, output_args)
    replay.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="default: all"
    )
    add_command("validate", _validate, output_args)
    add_command("deduplicate", _deduplicate, output_args)
    merge = add_command("merge-state", _merge_state, output_args)
    merge.add_argument(
        "--since", type=date.fromisoformat, help="first snapshot date to merge"
    )

    stream = add_command("stream", _run_stream, input_args, output_args, ranking_args)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )
    stream.add_argument(
        "--keep-versions", type=int, help="delete this run's versions beyond these"
    )

    query = add_command("query", _run_query, input_args, save_args)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of %(choices)s"
    )
    return parser


def _build_ranking_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--run-date", type=date.fromisoformat, help="day of the run, YYYY-MM-DD"
    )
    parser.add_argument(
        "--min-hours", type=int, default=MIN_HOURS, help="play time that qualifies"
    )
    parser.add_argument(
        "--clamp-months", action="store_true", help="count plain calendar months"
    )
    parser.add_argument(
        "--weights",
        type=float,
        nargs=len(SCORE_TERMS),
        metavar=SCORE_TERMS,
        default=STANDARD_WEIGHTS,
        help="weights of the score's terms",
    )
    return parser
