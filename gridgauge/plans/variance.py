"""Nested variance decomposition of outage indicators by state, utility, set and month."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log1p, try_divide, var_pop, when

from gridgauge.defaults import YEAR
from gridgauge.operators.joins import splittable_join
from gridgauge.plans.current_values import get_current_values
from gridgauge.sources.crosswalk import crosswalk, set_states
from gridgauge.sources.indicators import indicator_rows
from gridgauge.storage.workspace import materialize

# Grouping column for each hierarchy level above month, ordered from coarsest to finest.
LEVELS = {"state": "state", "utility": "utility", "set": "set_id"}


def outage_variance_by_level(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Decompose the variance of log(1 + value) into nested sums of squares, per indicator."""
    reports = indicator_rows(spark, data_dir)
    values = get_current_values(reports, ["DEC", "FEC"], year).dropna(subset="utility")
    log_value = log1p("value")
    month_count = col("months")
    mean = col("mean")
    set_stats = materialize(
        values.filter(col("value") >= 0)
        .groupBy("indicator", "utility", "set_id")
        .agg(
            count("*").alias("months"),
            avg(log_value).alias("mean"),
            var_pop(log_value).alias("variance"),
            F.min(log_value).alias("lowest"),
            F.max(log_value).alias("highest"),
        )
        .join(set_states(crosswalk(spark, data_dir)), "set_id")
    )

    def aggregate_by(keys: list[str]) -> DataFrame:
        pooled_mean = (F.sum(month_count * mean) / F.sum(month_count)).alias("mean")
        return set_stats.groupBy(keys).agg(
            F.sum(month_count).alias("months"), pooled_mean
        )

    keys, terms = ["indicator"], []
    for level, column in LEVELS.items():
        parent_means = aggregate_by(keys).select(*keys, mean.alias("parent_mean"))
        subgroups = splittable_join(aggregate_by([*keys, column]), parent_means, keys)
        between_ss = month_count * (mean - col("parent_mean")) ** 2
        terms.append(subgroups.select("indicator", lit(level), lit(1), between_ss))
        keys = [*keys, column]
    terms.append(
        set_stats.select(
            "indicator", lit("month"), month_count, month_count * col("variance")
        )
    )

    all_terms = reduce(DataFrame.union, terms).toDF(
        "indicator", "level", "groups", "squares"
    )
    level_totals = materialize(
        all_terms.groupBy("indicator", "level").agg(
            F.sum("groups").alias("group_count"),
            F.sum("squares").alias("sum_of_squares"),
        )
    )
    variation_flags = set_stats.groupBy("indicator").agg(
        (F.max("highest") > F.min("lowest")).alias("varies")
    )
    total_ss = F.sum("sum_of_squares").over(Window.partitionBy("indicator"))
    share = when(col("varies"), try_divide("sum_of_squares", total_ss))
    return (
        level_totals.join(variation_flags, "indicator")
        .withColumn("share", share)
        .drop("varies")
    )
