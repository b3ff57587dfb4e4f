"""A pre-aggregated extract of the outage table, small enough for a dashboard to load in full."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, count, explode, isnull, lit

from gridgauge.defaults import YEAR
from gridgauge.operators.subtotals import level_name, group_with_subtotal
from gridgauge.plans.outage_parts import (
    OutageParts,
    has_month,
    partial_mean_aggs,
    month_bitmask,
    pooled_mean,
)
from gridgauge.storage.tables import overwrite_table
from gridgauge.storage.workspace import materialize, new_scratch_path

_GROUP_KEYS = ("indicator", "state", "month")


def dashboard_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = YEAR
) -> DataFrame:
    """Write counts and means by indicator, state and month, with subtotals over states and months.

    Each set is counted once per group, regardless of how many of its municipalities are in it.
    """
    parts = OutageParts(spark, data_dir, year)
    links_df = parts.links().dropna(subset="state")
    # On either side of the join, a null month or state marks a subtotal row.
    set_months_df = materialize(
        group_with_subtotal(parts.values(), ["set_id", "indicator"], over="month").agg(
            *partial_mean_aggs(),
            F.sum("reports").alias("reports"),
            month_bitmask().alias("months"),
        )
    )
    set_states_df = group_with_subtotal(links_df, ["set_id"], over="state").agg(
        F.sum("copies").alias("copies")
    )
    summary_df = (
        set_months_df.join(set_states_df, "set_id")
        .unionByName(
            _municipalities_per_group(set_months_df, parts), allowMissingColumns=True
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum(col("reports") * col("copies")).alias("row_count"),
            count("set_id").alias("set_count"),
            count("municipality_code").alias("municipality_count"),
            pooled_mean().alias("mean_value"),
        )
    )
    level = level_name("state", "month", ("state_month", "state", "month", "all"))
    target_dir = output_dir or new_scratch_path(spark, "dashboard-extract")
    return overwrite_table(summary_df.select(level, "*"), f"{target_dir}/summary")


def _municipalities_per_group(
    set_months_df: DataFrame, parts: OutageParts
) -> DataFrame:
    """Return each group's distinct municipalities served by a set with a report in that group."""
    links_df = parts.crosswalk().select("set_id", "state", "municipality_code").dropna()
    annual_df = set_months_df.filter(isnull("month")).select(
        "set_id", "indicator", "months"
    )
    coverage_df = group_with_subtotal(
        annual_df.join(links_df, "set_id"),
        ["indicator", "municipality_code"],
        over="state",
    ).agg(bit_or("months").alias("months"))
    months = explode(
        array(*(lit(month).cast("long") for month in (None, *range(1, 13))))
    )
    return (
        coverage_df.withColumn("month", months)
        .filter(isnull("month") | has_month(col("months"), col("month")))
        .select(*_GROUP_KEYS, "municipality_code")
    )
