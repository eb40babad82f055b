"""Tests for type casting and change detection against hand-computed results."""

import re
from unittest.mock import Mock

from pyspark.sql import functions as F

from skillboard.functions.numbers import LONG_MAX
from skillboard.operators import joins
from skillboard.plans import curation
from skillboard.plans.curation import filter_new_snapshots, cast_raw_rows
from skillboard.schemas import CURATED, RAW
from tests.support.compare import assert_same_rows
from tests.support.rows import make_raw_row, make_snapshot
from tests.support.spark import make_df, get_physical_plan


def parse_raw_row(spark, careful=False, **cells):
    raw_df = make_df(spark, [make_raw_row("ana", 20250301, **cells)], RAW)
    return cast_raw_rows(raw_df, careful=careful).first()


def test_raw_row_is_cast_to_curated_schema(spark):
    assert parse_raw_row(spark).asDict() == make_snapshot("ana", 20250301)


def test_ratios_round_half_up_and_are_null_for_zero_or_null_divisor(spark):
    row = parse_raw_row(
        spark, kills="1.005", assists="0", deaths="1.000", shots="0", hits=None
    )
    assert (row.kda, row.headshot_acc_ratio, row.dmg_per_hit) == (1.01, None, None)


def test_ratios_of_max_counts_do_not_overflow(spark):
    row = parse_raw_row(
        spark, kills="9" * 30, assists="9" * 30, deaths="2", hs="9" * 30, shots="100"
    )
    assert row.kda == row.headshot_acc_ratio == float(LONG_MAX)


def test_careful_parsing_does_not_truncate_wins_or_days(spark):
    cells = {"games_won": "1.234", "time_played": "150 días y 2 horas"}
    standard_row = parse_raw_row(spark, **cells)
    careful_row = parse_raw_row(spark, careful=True, **cells)
    assert (standard_row.games_won, standard_row.days_played) == (1, 15)
    assert (careful_row.games_won, careful_row.days_played) == (1_234, 150)


def test_snapshot_is_new_unless_all_five_tracked_columns_match(spark):
    curated_rows = [make_snapshot("ana", 20250310), make_snapshot(None, 20250201)]
    new_rows = [
        make_snapshot("ana", 20250301, kills=601),
        make_snapshot("ana", 20250301, kills=601),
        make_snapshot("Ana", 20250301),
        make_snapshot(None, 20250301),
        make_snapshot(None, 20250302),
    ]
    seen_rows = [
        make_snapshot("ana", 20250301),
        make_snapshot("ana", 20250301, hours=20, hits=1),
        make_snapshot("ana", 20250302, kills=601),
    ]
    new_df = filter_new_snapshots(
        make_df(spark, seen_rows + new_rows, CURATED),
        make_df(spark, curated_rows, CURATED),
    )
    assert_same_rows(new_df, new_rows)


def test_oversized_batch_still_prunes_most_history_before_shuffle(
    spark, as_if_large, monkeypatch
):
    def make_snapshots_df(start: int, end: int):
        columns = {
            name: F.lit(value) for name, value in make_snapshot("ana", 20250301).items()
        }
        return (
            spark.range(start, end)
            .withColumns(columns | {"kills": F.col("id")})
            .to(CURATED)
        )

    monkeypatch.setattr(
        curation, "first_dates", first_dates_spy := Mock(wraps=curation.first_dates)
    )
    batch_size = 10 * joins.MAX_FILTER_WORDS
    assert (
        filter_new_snapshots(
            make_snapshots_df(-10, batch_size - 10), make_snapshots_df(0, 50_000)
        ).count()
        == 10
    )
    (shuffle_input_df,) = first_dates_spy.call_args.args
    assert shuffle_input_df.count() < 5_000
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi", get_physical_plan(shuffle_input_df)
    )
