"""Ranking parameters: the run date, the minimum qualifying play time and the score weights."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from skillboard.schemas import HISTORY_MONTHS

MIN_HOURS = 5
# The nickname the game assigns to any account that has not set one.
DEFAULT_NICKNAME = "Player"


class ScoreWeights(NamedTuple):
    """Weight of each metric in the skill score, in summation order."""

    shot_acc_ratio: float = 0.5
    headshot_acc_ratio: float = 3.0
    kda: float = 10.0
    dps: float = 1.0
    points_per_minute: float = 0.5
    kills_per_minute: float = 0.5


STANDARD_WEIGHTS = ScoreWeights()
SCORE_TERMS = ScoreWeights._fields
SCORE_DIVISOR = 10


def to_date_key(day: date) -> int:
    """Return `day` as YYYYMMDD."""
    return day.year * 10_000 + day.month * 100 + day.day


def to_month_key(day: date) -> int:
    """Return the month of `day` as YYYYMM."""
    return day.year * 100 + day.month


def get_snapshot_date(run_date: date) -> int:
    """Return the snapshot date, which is the day before `run_date`, as YYYYMMDD."""
    return to_date_key(run_date - timedelta(days=1))


def shift_month(month: int, offset: int) -> int:
    """Add `offset` calendar months to `month`. Both `month` and the result are YYYYMM."""
    year, month_index = divmod(month // 100 * 12 + month % 100 - 1 + offset, 12)
    return year * 100 + month_index + 1


@dataclass(frozen=True)
class RankingRun:
    """Parameters for a single ranking run. The library never reads the system clock.

    Attributes:
        as_of: The run date. Its snapshot covers the previous day.
        min_hours: Whole hours a player needs in at least one snapshot of the month to qualify.
        weights: The skill score weights.
        clamp_months: Use plain calendar months for the history window. By default, subtracting
            months preserves the day of the month and overflows into the next month if the
            target month is too short, so on 31 December "one month ago" is still December.
    """

    as_of: date
    min_hours: int = MIN_HOURS
    weights: ScoreWeights = STANDARD_WEIGHTS
    clamp_months: bool = False

    @property
    def snapshot_date(self) -> int:
        """The day before `as_of`, as YYYYMMDD."""
        return get_snapshot_date(self.as_of)

    @property
    def month(self) -> int:
        """The month in which players must qualify, as YYYYMM."""
        return self.snapshot_date // 100

    @property
    def history_months(self) -> list[int]:
        """The months in the history window, oldest first, as YYYYMM."""
        months = [self._months_ago(HISTORY_MONTHS)]
        while months[-1] < self._months_ago(1):
            months.append(shift_month(months[-1], 1))
        return months

    def _months_ago(self, num_months: int) -> int:
        target_month = shift_month(to_month_key(self.as_of), -num_months)
        if self.clamp_months:
            return target_month
        first_day = date(target_month // 100, target_month % 100, 1)
        return to_month_key(first_day + timedelta(days=self.as_of.day - 1))
