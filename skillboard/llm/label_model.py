"""A generative model of labeling function (LF) votes, given a mostly unobserved label.

Each document belongs to the negative class or to one of a few latent positive classes, such as abuse
in different languages. Each LF has a firing rate per class and may depend on one other LF. The
dependencies form the tree that explains most of the correlation (Chow and Liu, 1968), so redundant
LFs are not double-counted. The model is fitted by expectation-maximization (EM), which needs only
the document count per vote pattern. Spark computes these counts.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

# Bounds the number of vote patterns, and therefore the rows collected to the driver.
MAX_LABELING_FUNCTIONS = 16
_ITERATIONS = 60
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. Latent class 0 has label 0, and all other classes have label 1.

    Attributes:
        shares: Prior probability of each latent class.
        parents: Each LF's parent in the dependency tree, or -1 for the root.
        rates: Firing probabilities, indexed by class, LF and parent vote.
        accuracies: Probability that an LF agrees with the label, indexed by label and LF.
        correlations: Pairwise LF correlations, indexed by label, LF and LF.
    """

    shares: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @property
    def prior(self) -> float:
        """The prior probability of label 1."""
        return float(1 - self.shares[0])

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each vote bitmask."""
        return 1 - _softmax(self.log_likelihoods(patterns))[0]

    def log_likelihoods(self, patterns: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each latent class and vote pattern."""
        votes = _unpack_bits(patterns, len(self.parents))
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], 0)
        rates = self.rates[:, np.arange(len(self.parents)), parent_votes]
        return (
            np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
            + np.log(self.shares)[:, None]
        )


def fit_label_model(
    df: DataFrame, num_lfs: int, num_positive_classes: int = 1
) -> LabelModel:
    """Fit the model to rows of `votes` (one bit per LF) and `label` (0, 1 or null).

    Labeled rows anchor the fit. Their total weight is at least that of the unlabeled rows, so the
    latter cannot pull the two labels toward an unrelated split, such as by language.
    """
    if num_lfs > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"A label model takes at most {MAX_LABELING_FUNCTIONS} voters, not {num_lfs}."
        )
    pattern_counts = (
        df.fillna({"label": -1}).groupBy("votes", "label").count().collect()
    )
    patterns, labels, counts = (
        np.array(sorted(pattern_counts), np.int64).reshape(-1, 3).T
    )
    is_labeled = labels >= 0
    labeled_weight = max(
        1, counts[~is_labeled].sum() / max(1, counts[is_labeled].sum())
    )
    weights = np.where(is_labeled, counts * labeled_weight, counts)
    class_labels = np.arange(1 + num_positive_classes)[:, None] > 0
    mismatch = is_labeled & (labels != class_labels)

    votes = _unpack_bits(patterns, num_lfs)
    logits = _initial_responsibilities(votes, num_positive_classes)
    for _ in range(_ITERATIONS):
        model = _maximization_step(
            votes, weights * _softmax(np.where(mismatch, -np.inf, logits))
        )
        logits = model.log_likelihoods(patterns)
    return model


def _initial_responsibilities(
    votes: np.ndarray, num_positive_classes: int
) -> np.ndarray:
    """Return initial class logits, with each positive class favoring a different group of LFs.

    Patterns with more than half the maximum vote count start out as positive.
    """
    lf_classes = np.arange(votes.shape[1]) * num_positive_classes // votes.shape[1]
    class_votes = (lf_classes == np.arange(num_positive_classes)[:, None]) @ votes.T
    margin = votes.sum(axis=1) - votes.sum(axis=1).max(initial=1) / 2
    return 4 * np.vstack([-margin, class_votes - class_votes.max(axis=0)])


def _maximization_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate model parameters from the per-class `weights` of each vote pattern (M-step)."""
    one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
    # Pair counts are indexed by class, first LF, second LF, first vote and second vote.
    class_counts = [
        np.tensordot(w[:, None, None] * one_hot, one_hot, (0, 0)) for w in weights
    ]
    pair_counts = np.swapaxes(class_counts, 2, 3) + _SMOOTHING
    joint, independent, marginals = _pair_probabilities(pair_counts)
    parents = _maximum_spanning_tree(
        (pair_counts * np.log(joint / independent)).sum(axis=(0, 3, 4))
    )
    # Share dependencies across classes, or a rare class could be mistaken for correlated LF errors.
    edge_counts = _fit_common_odds_ratio(
        pair_counts[:, np.arange(len(parents)), parents]
    )
    rates = edge_counts[:, :, 1] / edge_counts.sum(axis=2)
    rates[:, parents < 0] = marginals[:, parents < 0, None]

    class_sizes = weights.sum(axis=1) + _SMOOTHING
    joint, independent, marginals = _pair_probabilities(
        np.stack([pair_counts[0], pair_counts[1:].sum(axis=0)])
    )
    std = np.sqrt(marginals * (1 - marginals))
    return LabelModel(
        shares=class_sizes / class_sizes.sum(),
        parents=parents,
        rates=rates.clip(1e-12, 1 - 1e-12),
        accuracies=np.stack([1 - marginals[0], marginals[1]]),
        correlations=(joint - independent)[..., 1, 1]
        / (std[:, :, None] * std[:, None, :]),
    )


def _pair_probabilities(
    pair_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return joint probabilities, products of marginals and marginal firing probabilities."""
    joint = pair_counts / pair_counts.sum(axis=(3, 4), keepdims=True)
    independent = joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True)
    return joint, independent, joint[:, :, 0, 1].sum(axis=2)


def _fit_common_odds_ratio(counts: np.ndarray) -> np.ndarray:
    """Match the two-way marginals of `counts` by iterative proportional fitting.

    `counts` is indexed by class, LF, vote and parent vote.
    """
    fitted = np.ones_like(counts)
    for axis in (0, 2, 3) * _ITERATIONS:
        fitted *= counts.sum(axis, keepdims=True) / fitted.sum(axis, keepdims=True)
    return fitted


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.full(len(weights), -1)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=0))


def _unpack_bits(patterns: np.ndarray, num_bits: int) -> np.ndarray:
    return (patterns[:, None] >> np.arange(num_bits)) & 1
