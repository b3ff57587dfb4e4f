"""Train a classifier from the noisy votes of labeling functions, without ground-truth labels.

A vote is 1, -1, or 0 to abstain. Both steps operate on counts of each distinct combination of votes
and features, so input size is bounded by the number of labeling functions, not the corpus size.
"""

import numpy as np

from gridgauge.llm.odds import logit, sigmoid

# Prior accuracy of a labeling function, and the prior's weight as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.85, 20
# Labeling functions are assumed to be mostly correct by design, but never perfect.
ACCURACY_RANGE = (0.7, 0.98)
# Probability that a candidate is positive when every labeling function abstains.
ALL_ABSTAIN_PROBABILITY = 0.1

_MASKED_VOTES_WEIGHT = 0.1
_L2_REGULARIZATION = 0.02
_TOLERANCE = 1e-7


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, by expectation-maximisation.

    Errors are assumed to be independent. A single vote carries no information about accuracy, so
    only candidates with multiple votes are used.
    """
    has_vote = votes != 0
    counts = counts * (has_vote.sum(axis=1) > 1)
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    max_delta = 1.0
    while max_delta > _TOLERANCE:
        posteriors = compute_posteriors(votes, accuracies)[:, None]
        expected_correct = counts @ np.where(
            votes > 0, posteriors, (1 - posteriors) * has_vote
        )
        estimates = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            counts @ has_vote + PRIOR_VOTES
        )
        estimates = estimates.clip(*ACCURACY_RANGE)
        accuracies, max_delta = estimates, np.abs(estimates - accuracies).max()
    return accuracies


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of the positive class for each row of votes."""
    return np.where(
        votes.any(axis=1), sigmoid(votes @ logit(accuracies)), ALL_ABSTAIN_PROBABILITY
    )


def fit_classifier(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    """Fit logistic weights for the intercept, positive votes, negative votes and features.

    The targets are the posteriors. Each example is also included with its votes masked, which
    forces the features to be predictive on their own. Weights with no support in the data stay at
    the prior implied by the accuracies.
    """
    unmasked = np.column_stack([np.ones(len(votes)), votes > 0, votes < 0, features])
    masked = unmasked.copy()
    masked[:, 1 : 1 + 2 * votes.shape[1]] = 0
    examples = np.vstack([unmasked, masked])
    targets = np.tile(compute_posteriors(votes, accuracies), 2)
    sample_weights = np.concatenate([counts, _MASKED_VOTES_WEIGHT * counts])

    vote_weights = logit(accuracies) - logit(ALL_ABSTAIN_PROBABILITY)
    prior = np.concatenate(
        [
            [logit(ALL_ABSTAIN_PROBABILITY)],
            vote_weights,
            -vote_weights,
            np.zeros(features.shape[1]),
        ]
    )

    def loss(weights: np.ndarray) -> float:
        margins = examples @ weights
        log_loss = sample_weights @ (np.logaddexp(0, margins) - targets * margins)
        return log_loss + _L2_REGULARIZATION / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    while True:
        probs = sigmoid(examples @ weights)
        gradient = examples.T @ (
            sample_weights * (probs - targets)
        ) + _L2_REGULARIZATION * (weights - prior)
        hessian = (examples.T * (sample_weights * probs * (1 - probs))) @ examples
        step = np.linalg.solve(
            hessian + _L2_REGULARIZATION * np.eye(len(prior)), gradient
        )
        while np.abs(step).max() > _TOLERANCE and loss(weights - step) >= loss(weights):
            step /= 2
        if np.abs(step).max() <= _TOLERANCE:
            return weights
        weights = weights - step
