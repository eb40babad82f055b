"""Type casting of raw rows and change detection against the curated change log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.durations import careful_play_time_parts, play_time_parts
from skillboard.functions.metrics import stored_ratios
from skillboard.functions.numbers import (
    grouped_integer,
    leading_integer,
    parse_percentage,
)
from skillboard.operators.joins import bloom_prefilter, skew_join
from skillboard.plans.snapshots import with_period
from skillboard.schemas import CURATED
from skillboard.sources.scratch import checkpoint_with_count

# A snapshot counts as a change if this combination of values is new. Nulls never match.
CHANGE_KEY = ("nickname", "points", "kills", "assists", "deaths")

# Totals ignored by change detection.
_UNTRACKED_TOTALS = (
    "games_won",
    "headshots",
    "hits",
    "shots",
    "dmg_done",
    "days_played",
    "hours_played",
    "minutes_played",
)
# Curated column -> raw column, for counts that use a dot as the thousands separator.
_GROUPED_COUNTS = {
    "points": "points",
    "kills": "kills",
    "assists": "assists",
    "deaths": "deaths",
    "headshots": "hs",
    "hits": "hits",
    "shots": "shots",
    "dmg_done": "damage",
}
# Sorts before any real date, so a curated row excludes its key on all dates, even earlier ones.
_MIN_DATE_SENTINEL = 0


def cast_raw_rows(
    raw: DataFrame, carried: Sequence[str] = (), careful: bool = False
) -> DataFrame:
    """Cast raw string columns to the curated schema and append the `carried` passthrough columns.

    Historical curated data parses '1.234' wins as 1 and misparses unusual play times. The default
    keeps this behavior so that new rows stay comparable. Set `careful` to parse both correctly.
    """
    parse_wins = grouped_integer if careful else leading_integer
    parse_play_time = careful_play_time_parts if careful else play_time_parts
    columns = {
        "list_position": leading_integer(raw["list_position"]),
        "nickname": raw["cs_nick"],
        **{
            name: grouped_integer(raw[source])
            for name, source in _GROUPED_COUNTS.items()
        },
        "games_won": parse_wins(raw["games_won"]),
        "shot_acc_ratio": parse_percentage(raw["accuaracy"]),
        **parse_play_time(raw["time_played"]),
        "fecha_proceso": raw["fecha_proceso"].cast("long"),
    }
    return (
        raw.withColumns(columns)
        .withColumns(stored_ratios())
        .select(*CURATED.names, *carried)
    )


def filter_new_snapshots(
    incoming: DataFrame, curated: DataFrame, added: DataFrame | None = None
) -> DataFrame:
    """Return the typed rows that an incremental load would insert, processing oldest dates first.

    A row is dropped if its change key exists in `curated` on any date, or in `incoming` or `added`
    on an earlier date. Rows with the same date are not deduplicated against each other. A single
    aggregation handles all dates by finding the earliest date for each key.
    """
    incoming, row_count = checkpoint_with_count(incoming)
    key_and_date = [*CHANGE_KEY, "fecha_proceso"]
    existing_keys = curated.withColumn(
        "fecha_proceso", F.lit(_MIN_DATE_SENTINEL)
    ).select(*key_and_date)
    if added is not None:
        existing_keys = existing_keys.union(added.select(*key_and_date))
    key_dates = incoming.select(*key_and_date).union(
        bloom_prefilter(existing_keys, incoming, CHANGE_KEY, row_count)
    )
    return drop_later_duplicates(incoming, first_dates(key_dates), row_count)


def first_dates(snapshots: DataFrame) -> DataFrame:
    """Return the earliest date for each change key as `first_date`."""
    return snapshots.groupBy(*CHANGE_KEY).agg(
        F.min("fecha_proceso").alias("first_date")
    )


def drop_later_duplicates(
    snapshots: DataFrame, first_seen: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Drop snapshots dated after their key's date in `first_seen`, the output of `first_dates`."""
    first_date = F.col("first_date")
    return (
        skew_join(snapshots, first_seen, CHANGE_KEY, "left", row_count)
        .filter(first_date.isNull() | (F.col("fecha_proceso") <= first_date))
        .select(*CURATED.names)
    )


def find_skipped_changes(incoming: DataFrame, curated: DataFrame) -> DataFrame:
    """Find typed rows that change detection drops even though they contain new data.

    The `reason` is 'other_month' if the row's change key exists only in other months, and
    'other_stats' if it exists in the same month but with different untracked totals.
    """
    # Wrap the totals in a struct for null-safe comparison.
    totals = F.struct(*_UNTRACKED_TOTALS).alias("totals")
    columns = [*CHANGE_KEY, "periodo", totals, "fecha_proceso"]
    batch, row_count = checkpoint_with_count(
        with_period(incoming).select(*columns, "list_position")
    )
    existing = with_period(curated).select(*columns)

    state_key = [*CHANGE_KEY, "periodo", "totals"]
    existing_states = (
        bloom_prefilter(existing, batch, state_key, row_count)
        .select(*state_key)
        .distinct()
    )
    changes, change_count = checkpoint_with_count(
        skew_join(batch, existing_states, state_key, "left_anti", row_count)
    )
    candidates = bloom_prefilter(existing, changes, CHANGE_KEY, change_count)
    matches = candidates.groupBy(*CHANGE_KEY).agg(
        F.max("fecha_proceso").alias("matched_date"),
        F.collect_set("periodo").alias("months"),
    )
    is_same_month = F.array_contains("months", F.col("periodo"))
    return skew_join(changes, matches, CHANGE_KEY, row_count=change_count).select(
        "nickname",
        "fecha_proceso",
        "list_position",
        "matched_date",
        F.when(is_same_month, "other_stats").otherwise("other_month").alias("reason"),
    )


def deduplicate_snapshots(curated: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate on all curated columns except `list_position`, keeping its minimum value.

    `copies` counts the source rows per output row, including those from earlier deduplication.
    `aggregates` are evaluated over each group of duplicates.
    """
    dedup_cols = [name for name in CURATED.names if name != "list_position"]
    copies = F.sum("copies") if "copies" in curated.columns else F.count("*")
    deduped = curated.groupBy(*dedup_cols).agg(
        F.min("list_position").alias("list_position"),
        copies.alias("copies"),
        *aggregates
    )
    return with_period(deduped).select(
        *CURATED.names, "periodo", *deduped.columns[len(CURATED) :]
    )
