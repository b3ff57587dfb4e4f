"""Gaps-and-islands grouping and sessionization for time series."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def group_by_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    continues_run: Callable[[WindowSpec], Column],
) -> GroupedData:
    """Group each series into maximal runs of consecutive rows, numbered from 1 in ``run``.

    ``continues_run`` takes the time-ordered window and returns whether a row extends the current
    run. Aggregate to one row per month or hour first, so the date range bounds the partition size.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    flagged_df = df.withColumn("_starts", when(continues_run(window), 0).otherwise(1))
    run_id = F.sum("_starts").over(window)
    return flagged_df.withColumn("run", run_id).groupBy(*keys, "run")


def group_by_sessions(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    longest_step: int,
    end: str | None = None,
) -> GroupedData:
    """Group rows into sessions, allowing a gap of up to ``longest_step`` after any earlier end."""

    def continues_session(window: WindowSpec) -> Column:
        max_prior_end = F.max(end or start).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return col(start) - max_prior_end <= longest_step

    return group_by_runs(df, keys, start, continues_session)
