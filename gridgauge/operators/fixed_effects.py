"""Exact two-way fixed effects, for any number of entities over a bounded number of periods.

Eliminating the entity effects leaves one normal equation per period. Each partition computes
partial sums of those equations, so the fit takes a single pass and needs no iterative solver.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    from_json,
    lit,
    size,
    struct,
)

from gridgauge.operators.tasks import register_pickle_by_value
from gridgauge.storage.workspace import materialize

register_pickle_by_value(__name__)


def estimate_entity_effects(
    df: DataFrame, entity_col: str, time_col: str, value_col: str, num_periods: int
) -> DataFrame:
    """Return each entity's ``observations`` count, ``mean``, and ``effect`` net of time effects.

    ``time_col`` ranges from 0 to ``num_periods - 1``, with at most one row per entity and period.
    Time effects average 0 over the rows of each group of entities connected by shared periods.
    """
    series = materialize(
        df.groupBy(entity_col)
        .agg(
            collect_list(struct(time_col, value_col)).alias("points"),
            avg(value_col).alias("mean"),
        )
        .select(entity_col, f"points.{time_col}", f"points.{value_col}", "mean")
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (_build_normal_equations(batch, num_periods) for batch in batches),
            np.zeros((num_periods, num_periods + 2)),
        )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": sums.flat[nonzero_indices]}
        )

    partial_sums = series.drop(entity_col).mapInArrow(
        compute_partial_sums, "cell long, amount double"
    )
    equations = np.zeros((num_periods, num_periods + 2))
    for flat_index, amount in (
        partial_sums.groupBy("cell").agg(F.sum("amount")).collect()
    ):
        equations.flat[flat_index] = amount

    time_effects = from_json(
        lit(json.dumps(_solve_time_effects(equations).tolist())), "array<double>"
    )
    time_effect_sum = aggregate(
        time_col, lit(0.0), lambda acc, t: acc + time_effects[t]
    )
    return series.select(
        entity_col,
        size(time_col).cast("long").alias("observations"),
        "mean",
        (col("mean") - time_effect_sum / size(time_col)).alias("effect"),
    )


def _build_normal_equations(batch: pa.RecordBatch, num_periods: int) -> np.ndarray:
    """Build one row per period: weighted overlap with each period, row count and centred sum."""
    periods, values, means = batch.columns
    entity_index = periods.value_parent_indices().to_numpy()
    period = periods.flatten().to_numpy()
    incidence = np.zeros((batch.num_rows, num_periods))
    incidence[entity_index, period] = 1
    overlap = (incidence / incidence.sum(axis=1, keepdims=True)).T @ incidence
    centred = values.flatten().to_numpy() - means.to_numpy()[entity_index]
    return np.column_stack(
        [overlap, incidence.sum(axis=0), np.bincount(period, centred, num_periods)]
    )


def _solve_time_effects(equations: np.ndarray) -> np.ndarray:
    overlap = equations[:, :-2]
    counts = equations[:, -2]
    centred_sums = equations[:, -1]
    connected = overlap > 0
    for _ in range(len(counts).bit_length()):
        connected = connected @ connected
    # Effects are identified only up to a constant within each connected component. Adding a
    # zero-mean constraint per component makes the solution unique. Empty periods get an effect of 0.
    system = np.diag(np.maximum(counts, 1)) - overlap + connected * counts
    return np.linalg.solve(system, centred_sums)
