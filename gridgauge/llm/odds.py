"""Conversions between probabilities and log-odds."""

import numpy as np


def sigmoid(margins):
    """Convert log-odds to probabilities. The tanh form cannot overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def logit(probabilities):
    """Convert probabilities strictly between 0 and 1 to log-odds."""
    return np.log(probabilities / (1 - probabilities))


def base_margin(labels: np.ndarray) -> float:
    """Return the positive-class log-odds, smoothed to handle single-class or empty input."""
    return float(logit((labels.sum() + 0.5) / (len(labels) + 1)))
