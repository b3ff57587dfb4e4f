"""State-level rankings and statistics for outage duration and frequency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    median,
    try_divide,
    when,
)

from gridgauge.defaults import OUTAGE_INDICATORS, YEAR
from gridgauge.functions.numbers import parse_decimal_point
from gridgauge.functions.statistics import ratio_if_positive
from gridgauge.operators.bootstrap import bootstrap_mean_interval
from gridgauge.operators.tasks import run_concurrently
from gridgauge.plans.current_values import read_current_series
from gridgauge.plans.outage_parts import (
    OutageParts,
    has_month,
    partial_mean_aggs,
    month_bitmask,
    pooled_mean,
    indicator_value,
)
from gridgauge.sources.crosswalk import crosswalk, set_states
from gridgauge.sources.indicators import indicator_rows, select_indicators
from gridgauge.storage.workspace import materialize


def rank_states_by_duration(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Rank the states by their mean monthly outage hours per consumer."""
    return rank_states(OutageParts(spark, data_dir, year), "DEC")


def rank_states_by_frequency(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Rank the states by their mean monthly outages per consumer."""
    return rank_states(OutageParts(spark, data_dir, year), "FEC")


def state_scorecard(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Return each state's outage means and ranks, mean rainfall and median municipal population."""
    parts = OutageParts(spark, data_dir, year)
    set_totals = (
        parts.values()
        .groupBy("year", "set_id")
        .agg(
            *partial_mean_aggs("DEC"),
            *partial_mean_aggs("FEC"),
            month_bitmask().alias("months"),
        )
    )
    set_stats, weather, links = run_concurrently(
        spark,
        lambda: materialize(set_totals),
        lambda: materialize(parts.weather()),
        lambda: materialize(parts.links()),
    )
    outages = (
        set_stats.join(set_states(links), "set_id")
        .groupBy("year", "state")
        .agg(
            pooled_mean("DEC").alias("mean_dec"),
            pooled_mean("FEC").alias("mean_fec"),
            bit_or("months").alias("months"),
        )
    )
    rain = when(has_month(col("months"), col("month")), col("mean_rain_mm"))
    with_rain = (
        outages.join(weather, "state", "left")
        .groupBy("year", "state", "mean_dec", "mean_fec")
        .agg(avg(rain).alias("mean_rain_mm"))
    )
    # An exact median is safe here: the population data is limited to a single workbook sheet.
    median_populations = (
        links.join(set_stats, "set_id", "semi")
        .select("state", "municipality_code", "population")
        .dropna()
        .distinct()
        .groupBy("state")
        .agg(median("population").alias("median_population"))
    )
    return with_rain.join(median_populations, "state", "left").select(
        "state",
        "mean_dec",
        _rank_among_states("mean_dec").alias("dec_rank"),
        "mean_fec",
        _rank_among_states("mean_fec").alias("fec_rank"),
        "mean_rain_mm",
        "median_population",
    )


def state_duration_intervals(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each state's mean outage duration.

    Whole sets are resampled because the monthly values within a set are strongly correlated.
    """
    parts = OutageParts(spark, data_dir, year)
    set_stats = parts.values(["DEC"]).groupBy("set_id").agg(*partial_mean_aggs())
    intervals = bootstrap_mean_interval(
        set_stats.join(parts.set_states(), "set_id"),
        "state",
        "set_id",
        "value_sum",
        "value_count",
    )
    return intervals.withColumnsRenamed({"units": "set_count", "mean": "mean_value"})


def consumer_weighted_state_means(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    indicators: Sequence[str] = OUTAGE_INDICATORS,
) -> DataFrame:
    """Average each outage indicator per state, weighting set-months by consumer count."""
    parts = OutageParts(spark, data_dir, year)
    codes = [*indicators, "NumCon"]
    set_months = (
        parts.values(codes)
        .groupBy("set_id", "month")
        .agg(*(avg(indicator_value(code)).alias(code) for code in codes))
        .join(parts.set_states(), "set_id")
    )
    weight = col("NumCon")
    return (
        set_months.unpivot(["state", "NumCon"], list(indicators), "indicator", "value")
        .dropna()
        .groupBy("state", "indicator")
        .agg(
            count("*").alias("set_months"),
            F.sum(weight).alias("weight_sum"),
            try_divide(F.sum(col("value") * weight), F.sum(weight)).alias(
                "weighted_mean"
            ),
        )
    )


def state_rank_sensitivity(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compare each state's duration rank under equal, municipality and consumer set weights."""
    weighted = consumer_weighted_state_means(spark, data_dir, year, ["DEC"])
    means = rank_states_by_duration(spark, data_dir, year).join(
        weighted, "state", "left"
    )
    ranks = {
        "rank_by_sets": col("state_rank"),
        "rank_by_municipalities": _rank_among_states("row_mean"),
        "rank_by_consumers": _rank_among_states("weighted_mean"),
    }
    ranked = means.withColumn("year", lit(year)).withColumns(ranks)
    return ranked.select(
        "state", *ranks, (greatest(*ranks) - least(*ranks)).alias("spread")
    )


def state_ranks_with_decimal_points(
    spark: SparkSession, data_dir: str, year: int = YEAR, indicator: str = "DEC"
) -> DataFrame:
    """Compare each state's mean and rank before and after repairing misparsed decimal points.

    A value such as ``1.57`` is loaded as 157, and a few such errors can change the ranking.
    After repair, a misparsed value matches its corrected report and the two are deduplicated.
    """
    reports = indicator_rows(spark, data_dir, dated=False)
    value = col("value")
    repaired = coalesce(parse_decimal_point(col("value_text")), value)
    variants = {
        "loaded": value,
        "repaired": repaired,
        "slip": when(repaired != value, value),
    }
    # Treat each parsing variant as a separate indicator so it is deduplicated independently.
    set_stats = (
        select_indicators(reports, year, [indicator], keep=["value_text"])
        .withColumns(variants)
        .unpivot(["year", "set_id", "month"], list(variants), "indicator", "value")
        .dropna(subset="value")
        .distinct()
        .groupBy("year", "set_id")
        .agg(*(agg_expr for name in variants for agg_expr in partial_mean_aggs(name)))
    )
    state_stats = (
        set_stats.join(set_states(crosswalk(spark, data_dir)), "set_id")
        .groupBy("year", "state")
        .agg(
            F.sum("slip_count").alias("slip_count"),
            pooled_mean("loaded").alias("loaded_mean"),
            pooled_mean("repaired").alias("repaired_mean"),
        )
    )
    return state_stats.select(
        "state",
        "slip_count",
        "loaded_mean",
        _rank_among_states("loaded_mean").alias("loaded_rank"),
        "repaired_mean",
        _rank_among_states("repaired_mean").alias("repaired_rank"),
    )


def state_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly DEC and FEC year over year, using sets present in both years."""
    month_window = Window.partitionBy("set_id", "indicator", "month").orderBy("year")
    has_previous_year = lag("year").over(month_window) == col("year") - 1
    pairs = (
        read_current_series(spark, data_dir, ["DEC", "FEC"])
        .withColumn(
            "previous", when(has_previous_year, lag("value").over(month_window))
        )
        .dropna(subset="previous")
    )
    return (
        pairs.join(set_states(crosswalk(spark, data_dir)), "set_id")
        .groupBy("state", "indicator", "year", "month")
        .agg(
            count("*").alias("set_count"),
            avg("value").alias("mean_value"),
            avg("previous").alias("previous_mean"),
            ratio_if_positive(avg("value"), avg("previous")).alias("ratio"),
            count_if(col("value") > col("previous")).alias("worse_sets"),
        )
    )


def rank_states(parts: OutageParts, indicator: str) -> DataFrame:
    """Rank the states by an indicator, counting each set once per month.

    ``row_mean`` is the simple mean over the outage table, which implicitly weights each set by
    its municipality count. It is included to show the effect of that weighting.
    """
    report_count = col("reports")
    copy_count = col("copies")
    set_stats = (
        parts.values([indicator])
        .groupBy("year", "set_id")
        .agg(
            *partial_mean_aggs(),
            F.sum(col("value") * report_count).alias("reported_sum"),
            F.sum(report_count).alias("reports"),
        )
    )
    state_stats = (
        set_stats.join(parts.state_copies().dropna(subset="state"), "set_id")
        .groupBy("year", "state")
        .agg(
            pooled_mean().alias("mean_value"),
            count("*").alias("set_count"),
            (
                F.sum(col("reported_sum") * copy_count)
                / F.sum(report_count * copy_count)
            ).alias("row_mean"),
        )
    )
    rank = _rank_among_states("mean_value").alias("state_rank")
    return state_stats.select("state", rank, "mean_value", "set_count", "row_mean")


def _rank_among_states(mean_col: str) -> Column:
    """Rank state-year rows in descending order within each year, rounding so equal means tie."""
    rank = F.rank().over(
        Window.partitionBy("year").orderBy(F.round(mean_col, 6).desc())
    )
    return when(isnotnull(mean_col), rank.cast("long"))
