"""Player metrics computed from curated snapshot columns.

Metrics are null when an input is null or a divisor is zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import weighted_sum
from skillboard.rules import SCORE_DIVISOR, ScoreWeights

RATES = ("wins_per_hour", "points_per_minute", "kills_per_minute", "dps")


def whole_hours() -> Column:
    """Return the play time in whole hours, ignoring the minutes."""
    return F.col("days_played") * 24 + F.col("hours_played")


def play_minutes() -> Column:
    """Return the total play time in minutes."""
    return whole_hours() * 60 + F.col("minutes_played")


def stored_ratios() -> dict[str, Column]:
    """Return the curated table's rounded ratios, computed as doubles to avoid 64-bit overflow."""
    fractions = {
        "kda": (F.col("kills").cast("double") + F.col("assists"), "deaths"),
        "headshot_acc_ratio": (F.col("headshots") * 100.0, "shots"),
        "dmg_per_hit": ("dmg_done", "hits"),
    }
    return {
        name: F.round(F.try_divide(*fraction), 2)
        for name, fraction in fractions.items()
    }


def rates() -> dict[str, Column]:
    """Return the unrounded `RATES`, normalized by play time so longer play gives no advantage."""
    minutes = play_minutes()
    hours = (
        F.col("minutes_played") / 60 + F.col("hours_played") + F.col("days_played") * 24
    )
    return {
        "wins_per_hour": F.try_divide("games_won", hours),
        "points_per_minute": F.try_divide("points", minutes),
        "kills_per_minute": F.try_divide("kills", minutes),
        "dps": F.try_divide("dmg_done", minutes * 60.0),
    }


def skill_score(weights: ScoreWeights) -> Column:
    """Compute the weighted skill score. Requires the stored ratio and `RATES` columns."""
    return weighted_sum(weights._asdict()) / SCORE_DIVISOR


def mean_interval_hours(condition: Column | bool = True) -> Column:
    """Aggregate a player's snapshots matching `condition` into the mean hours per interval.

    The matching snapshots must fall within one month. An interval is a snapshot's hours, rounded
    up from 31 minutes, minus the previous snapshot's whole hours. The sum telescopes to the last
    whole hours plus the round-ups, so the mean needs no sort, supports partial aggregation before
    the shuffle and is independent of row order.
    """
    condition, hours = F.lit(condition), whole_hours()
    # Days and hours have at most three digits, so this key sorts by date and then by hours.
    sort_key = F.col("fecha_proceso") * 100_000 + hours
    last_hours = F.max_by(hours, F.when(condition, sort_key))
    round_up_count = F.count_if(condition & (F.col("minutes_played") > 30))
    return F.round(F.try_divide(last_hours + round_up_count, F.count_if(condition)), 2)


def active_day_bitmask(condition: Column | bool = True) -> Column:
    """Aggregate rows matching `condition` into a bitmask where bit N marks day N of the month."""
    day_bit = F.expr("shiftleft(1L, int(fecha_proceso % 100))")
    return F.bit_or(F.when(F.lit(condition), day_bit).otherwise(0))


def count_distinct_days(condition: Column | bool = True) -> Column:
    """Count distinct dates in one month's matching rows, avoiding a COUNT DISTINCT shuffle."""
    return F.bit_count(active_day_bitmask(condition)).cast("long")
