"""Player swaps within a single block of teams. Runs in Spark's Python workers."""

import numpy as np
import pandas as pd

# Caps the work per task. Any remaining swaps are left for the next pass over all teams.
_MAX_SWEEPS = 100


def rebalance_teams(block: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    """Swap players between a block's strongest and weakest teams while the score gaps shrink.

    `block` has one row per team with `team_no`, `nicknames`, `scores` and `place` (strength rank).
    Teams are paired first with last, and so on. `was_open` flags one team of each initial pair
    whose gap a swap could reduce by more than `tolerance`.
    """
    block = block.sort_values("place")
    nicknames = np.stack(block["nicknames"])
    scores = np.stack(block["scores"])
    pair_count = len(block) // 2
    order = np.arange(len(block))
    was_improvable = np.zeros(len(block), dtype=bool)

    for sweep in range(_MAX_SWEEPS):
        weak = order[:pair_count]
        strong = order[::-1][:pair_count]
        gap_reduction, weak_slot, strong_slot = _find_best_swaps(
            scores[weak], scores[strong]
        )
        if sweep == 0:
            was_improvable[weak] = gap_reduction > tolerance
        should_swap = gap_reduction > tolerance / 50
        if not should_swap.any():
            break
        weak_idx = weak[should_swap], weak_slot[should_swap]
        strong_idx = strong[should_swap], strong_slot[should_swap]
        for values in (nicknames, scores):
            values[weak_idx], values[strong_idx] = values[strong_idx], values[weak_idx]
        order = np.argsort(scores.sum(axis=1), kind="stable")

    return block[["team_no"]].assign(
        nicknames=list(nicknames), scores=list(scores), was_open=was_improvable
    )


def _find_best_swaps(weak: np.ndarray, strong: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the gap reduction and both player indices of the best swap for each team pair."""
    pair_count, size = weak.shape
    gap = strong.sum(axis=1) - weak.sum(axis=1)
    score_deltas = (strong[:, None, :] - weak[:, :, None]).reshape(
        pair_count, size * size
    )
    new_gaps = np.abs(gap[:, None] - 2 * score_deltas)
    # With very large scores, rounding error could look like improvement and prevent convergence.
    epsilon = 1e-12 * (np.abs(weak) + np.abs(strong)).sum(axis=1)
    return np.abs(gap) - new_gaps.min(axis=1) - epsilon, *np.divmod(
        new_gaps.argmin(axis=1), size
    )
