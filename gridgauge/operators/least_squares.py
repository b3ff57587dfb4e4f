"""Ordinary least squares from one aggregation of means and covariances."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

from gridgauge.functions.statistics import has_variance
from gridgauge.storage.tables import create_local_dataframe

# Terms are treated as collinear if their correlation matrix is this close to singular.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. ``unique`` is False if the fit is rank-deficient."""

    observations: int
    intercept: float
    slopes: dict[str, float]
    target_mean: float
    r_squared: float | None
    unique: bool

    def predict(self) -> Column:
        """Return the prediction, computed from columns named after the terms."""
        contributions = (col(term) * slope for term, slope in self.slopes.items())
        return sum(contributions, lit(self.intercept))


def fit(df: DataFrame, target_col: str, terms: Sequence[str]) -> LinearFit | None:
    """Fit a linear model, or return None for empty input. The columns must not contain nulls."""
    moments = df.agg(*_moment_aggregates([*terms, target_col])).first()
    return _fit_from_moments(moments, terms) if moments.observations else None


def fit_by_group(
    df: DataFrame, group_col: str, target_col: str, terms: Sequence[str]
) -> DataFrame:
    """Fit a linear model per group and return one row per group and term.

    ``group_col`` must be a low-cardinality string column. Rank-deficient fits have null
    coefficients and R-squared.
    """
    records = []
    for moments in (
        df.groupBy(group_col).agg(*_moment_aggregates([*terms, target_col])).collect()
    ):
        model = _fit_from_moments(moments, terms)
        for term, coefficient in {"intercept": model.intercept, **model.slopes}.items():
            coefficient, r_squared = (
                (coefficient, model.r_squared) if model.unique else (None, None)
            )
            records.append(
                (moments[group_col], term, coefficient, model.observations, r_squared)
            )
    stats_schema = "coefficient double, observation_count bigint, r_squared double"
    return create_local_dataframe(
        df.sparkSession, records, f"{group_col} string, term string, {stats_schema}"
    )


def _moment_aggregates(columns: Sequence[str]) -> list[Column]:
    pairs = itertools.combinations_with_replacement(columns, 2)
    return [
        count("*").alias("observations"),
        array(*map(avg, columns)).alias("means"),
        array(*itertools.starmap(covar_pop, pairs)).alias("covariances"),
        array(*(has_variance(col(name)) for name in columns)).alias("varying"),
    ]


def _fit_from_moments(moments: Row, terms: Sequence[str]) -> LinearFit:
    """Solve using standardized variables, so that the terms' scales do not affect the rank check."""
    size = len(terms) + 1
    upper_indices = np.triu_indices(size)
    covariance = np.zeros((size, size))
    covariance[upper_indices] = covariance.T[upper_indices] = moments.covariances
    stddev = np.sqrt(covariance.diagonal())
    scale = np.divide(1, stddev, out=np.zeros(size), where=moments.varying)
    correlation = covariance * np.outer(scale, scale)

    target_corr = correlation[:-1, -1]
    weights, _, rank, _ = np.linalg.lstsq(
        correlation[:-1, :-1], target_corr, _RANK_TOLERANCE
    )
    slopes = weights * scale[:-1] * stddev[-1]
    return LinearFit(
        observations=moments.observations,
        intercept=float(moments.means[-1] - slopes @ moments.means[:-1]),
        slopes=dict(zip(terms, slopes.tolist())),
        target_mean=moments.means[-1],
        r_squared=float(weights @ target_corr) if moments.varying[-1] else None,
        unique=bool(rank == len(terms)),
    )
