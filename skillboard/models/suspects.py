"""Detect accounts with anomalous daily gains."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import sum_columns, all_of, clamp, weighted_sum
from skillboard.operators.ranking import Ranking
from skillboard.operators.regression import Moments, compute_moments
from skillboard.plans.progress import compute_daily_gains
from skillboard.rules import DEFAULT_NICKNAME
from skillboard.sources.scratch import checkpoint

# Each signal is the log ratio of two daily metrics: (numerator, denominator).
SIGNALS = {
    "accuracy": ("hits_gain", "misses"),
    "headshot_kills": ("headshots_gain", "other_kills"),
    "kills_per_death": ("kills_gain", "deaths_gain"),
    "kills_per_minute": ("kills_gain", "minutes_gain"),
    "damage_per_hit": ("damage_gain", "hits_gain"),
    "minutes_per_day": ("minutes_gain", "days_covered"),
}

_EXTRA_GAINS = {
    "headshots_gain": "headshots",
    "hits_gain": "hits",
    "shots_gain": "shots",
}
_COUNT_COLUMNS = (*_EXTRA_GAINS, "kills_gain", "deaths_gain", "damage_gain")
_MIN_MINUTES = 10
_MINUTES_PER_DAY = 1_440
# Squared-distance cutoff: the 99.9th percentile of chi-squared with six degrees of freedom.
_OUTLIER_THRESHOLD = 22.46
# Caps each day's contribution, so a single bad row cannot flag an account.
_MAX_ANOMALY_SCORE = 2 * _OUTLIER_THRESHOLD
# Pseudo-count of normal days added to every account, to shrink scores based on little data.
_SMOOTHING_DAYS = 5
_REFITS = 2
# Round to mask floating-point differences caused by distributed summation order.
_DECIMALS = 6


def suspect_accounts(snapshots: DataFrame) -> DataFrame:
    """Rank all accounts by how anomalous their play is, most suspicious first.

    The baseline is a multivariate normal distribution of `SIGNALS` over all days of play, refitted
    without outliers so that cheaters don't bias it. A day's anomaly score is its squared
    Mahalanobis distance. Days with too little play time, or with decreasing or missing totals, are
    not scored. The default nickname is not an account and is excluded.

    Returns `nickname`, `judged_days`, `unusual_days`, `main_signal` (the most anomalous signal),
    `main_signal_z` (its mean z-score), `suspicion` (the mean excess anomaly score: near 0 for
    normal play, null if no days were scored) and `suspect_rank`.
    """
    daily_signals = checkpoint(
        _daily_signals(snapshots.filter(F.col("nickname") != DEFAULT_NICKNAME))
    )
    baseline = _fit_baseline(daily_signals)
    anomaly_score = F.col("surprise")
    top_signal = _most_anomalous_signal(baseline)
    excess = F.sum(clamp(anomaly_score, 0.0, _MAX_ANOMALY_SCORE) - len(SIGNALS))
    suspicion = excess / (F.count(anomaly_score) + _SMOOTHING_DAYS)
    accounts = (
        _with_anomaly_scores(daily_signals, baseline)
        .groupBy("nickname")
        .agg(
            F.count(anomaly_score).alias("judged_days"),
            F.count_if(anomaly_score > _OUTLIER_THRESHOLD).alias("unusual_days"),
            top_signal["name"].alias("main_signal"),
            F.round(top_signal["z"], _DECIMALS).alias("main_signal_z"),
            F.round(suspicion, _DECIMALS).alias("suspicion"),
        )
    )
    return Ranking(accounts, "suspicion").positions("suspect_rank")


def _daily_signals(snapshots: DataFrame) -> DataFrame:
    """Return each player's signals per snapshot; all are null for days that fail validation."""
    # Play time that exceeds the elapsed time indicates carried-over totals rather than real play.
    has_valid_minutes = F.col("minutes_gain").between(
        _MIN_MINUTES, F.col("days_covered") * _MINUTES_PER_DAY
    )
    is_valid = (
        has_valid_minutes
        & (F.col("shots_gain") > 0)
        & all_of(F.col(gain) >= 0 for gain in _COUNT_COLUMNS)
    )
    derived_columns = {
        "judged": is_valid,
        "misses": F.greatest(F.try_subtract("shots_gain", "hits_gain"), F.lit(0)),
        "other_kills": F.greatest(
            F.try_subtract("kills_gain", "headshots_gain"), F.lit(0)
        ),
    }
    signals = (
        F.when(F.col("judged"), F.log1p(numerator) - F.log1p(denominator)).alias(name)
        for name, (numerator, denominator) in SIGNALS.items()
    )
    return (
        compute_daily_gains(snapshots, **_EXTRA_GAINS)
        .withColumns(derived_columns)
        .select("nickname", *signals)
    )


def _fit_baseline(daily_signals: DataFrame) -> Moments:
    baseline = compute_moments(daily_signals, list(SIGNALS))
    for _ in range(_REFITS):
        scored = _with_anomaly_scores(daily_signals, baseline)
        baseline = compute_moments(
            scored, list(SIGNALS), weight=F.col("surprise") <= _OUTLIER_THRESHOLD
        )
    return baseline


def _with_anomaly_scores(daily_signals: DataFrame, baseline: Moments) -> DataFrame:
    """Add each `<signal>_offset` from the baseline mean, and the anomaly score as `surprise`."""
    offsets = {
        f"{name}_offset": F.col(name) - float(mean)
        for name, mean in zip(SIGNALS, baseline.means, strict=True)
    }
    anomaly_score = sum_columns(
        F.col(offset) * weighted_sum(dict(zip(offsets, row, strict=True)))
        for offset, row in zip(offsets, baseline.precision(), strict=True)
    )
    return daily_signals.withColumns(offsets).withColumn("surprise", anomaly_score)


def _most_anomalous_signal(baseline: Moments) -> Column:
    """Aggregate to the `name` and mean `z` score of the signal farthest from the baseline."""
    candidates = []
    for name, variance in zip(SIGNALS, baseline.covariance.diagonal(), strict=True):
        z = F.try_divide(F.avg(f"{name}_offset"), F.lit(math.sqrt(variance)))
        candidate = F.struct(
            F.abs(z).alias("size"), F.lit(name).alias("name"), z.alias("z")
        )
        candidates.append(F.when(z.isNotNull(), candidate))
    return F.greatest(*candidates)
