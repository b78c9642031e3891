"""Generative label model that combines votes from noisy labelling functions (LFs) into probabilistic labels.

Each LF fires with a probability that depends on the latent label. Assuming independence would double-count
correlated LFs, so each is also conditioned on its most informative neighbour, forming a Chow-Liu tree.
Expectation-maximisation (EM) jointly estimates the tree structure and the probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Priors: the positive class rate, and a pseudo-count of rows in which each LF fires once.
_PRIOR_SHARE, _PRIOR_ROWS = 0.1, 100
_MOST_ROUNDS, _TOLERANCE = 100, 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``share`` is the positive class rate, and ``precision`` is that rate among the rows where each LF fires.
    ``correlation`` holds the pairwise within-class LF correlations. ``firing[y, j, v]`` is the probability
    that LF ``j`` fires given class ``y`` and vote ``v`` (1 if fired, else 0) from LF ``parents[j]``.
    The root of the tree is its own parent, and its parent vote is always treated as 0.
    """

    share: float
    precision: np.ndarray
    correlation: np.ndarray
    parents: np.ndarray
    firing: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row of ``votes`` (1 where an LF fired, else 0)."""
        firing_probs = self.firing[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        log_prob_negative, log_prob_positive = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return sigmoid(_logit(self.share) + log_prob_positive - log_prob_negative)


def fit_label_model(
    votes: np.ndarray, row_counts: np.ndarray, labels: np.ndarray, priors: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns, given each pattern's row count and label (NaN if unlabelled).

    ``priors`` are initial LF precision estimates, each with a pseudo-count of one row. Labels are optional.
    If any are given, the total weight of the unlabelled rows is capped at that of the labelled rows, which
    prevents the latent class from drifting to some other property of the texts.
    """
    is_labelled = ~np.isnan(labels)
    weights = row_counts.astype(float)
    if is_labelled.any() and not is_labelled.all():
        weights[~is_labelled] *= min(
            1.0, row_counts[is_labelled].sum() / row_counts[~is_labelled].sum()
        )
    posterior = sigmoid(
        _logit(_PRIOR_SHARE) + votes @ (_logit(priors) - _logit(_PRIOR_SHARE))
    )
    for _ in range(_MOST_ROUNDS):
        soft_labels = np.where(is_labelled, labels, posterior)
        model = _maximisation_step(
            votes,
            np.stack([weights * (1 - soft_labels), weights * soft_labels]),
            priors,
        )
        previous_posterior = posterior
        posterior = model.posterior(votes)
        if np.allclose(posterior, previous_posterior, atol=_TOLERANCE):
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _logit(probability):
    return np.log(probability / (1 - probability))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents != np.arange(len(parents)))


def _maximisation_step(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> LabelModel:
    """Run the M-step. ``counts[y, i]`` is the expected number of class ``y`` rows with pattern ``votes[i]``."""
    one_hot = np.stack([1 - votes, votes]).astype(float)
    joint = (
        np.einsum("yi,aij,bik->yabjk", counts, one_hot, one_hot, optimize=True) + 1e-9
    )
    class_totals = joint.sum(axis=(1, 2), keepdims=True)
    independent = (
        joint.sum(axis=2, keepdims=True)
        * joint.sum(axis=1, keepdims=True)
        / class_totals
    )
    parents = _spanning_tree((joint * np.log(joint / independent)).sum(axis=(0, 1, 2)))
    covariance = (joint - independent)[:, 1, 1].sum(axis=0)
    std = np.sqrt(np.maximum(np.diag(covariance), 1e-6))

    positive_rate = (counts[1].sum() + _PRIOR_SHARE) / (counts.sum() + 1)
    firing_counts = counts @ votes + np.stack([1 - priors, priors])
    marginal_rates = firing_counts / (
        counts.sum(axis=1, keepdims=True)
        + np.array([[1 - _PRIOR_SHARE], [_PRIOR_SHARE]]) * _PRIOR_ROWS
    )
    parent_one_hot = np.stack(
        [1 - _parent_votes(votes, parents), _parent_votes(votes, parents)], axis=2
    )
    trials = np.einsum("yi,ijv->yjv", counts, parent_one_hot)
    hits = np.einsum("yi,ij,ijv->yjv", counts, votes, parent_one_hot)
    precision = firing_counts[1] / firing_counts.sum(axis=0)
    correlation = covariance / np.outer(std, std)
    return LabelModel(
        float(positive_rate),
        precision,
        correlation,
        parents,
        (hits + marginal_rates[..., None]) / (trials + 1),
    )


def _spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum mutual information spanning tree (Prim's algorithm from LF 0)."""
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
