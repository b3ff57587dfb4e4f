"""Unjoined inputs of the outage table, for analyses that can avoid its join fan-out.

The table duplicates each report for every municipality of its set, and nearly every analysis
starts by undoing that. Pre-aggregating reports and links to one row per set gives the same
results, and a skewed set costs the sum of its report and link counts rather than their product.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    getbit,
    lit,
    try_divide,
    when,
)

from gridgauge.defaults import INDICATORS, YEAR
from gridgauge.operators.joins import splittable_join
from gridgauge.plans.weather import state_weather
from gridgauge.sources.crosswalk import crosswalk, set_states
from gridgauge.sources.indicators import indicator_rows, select_indicators
from gridgauge.sources.population import load_population
from gridgauge.sources.stations import station_files


@dataclass(frozen=True)
class OutageParts:
    """The inputs of one year's outage table, read from a data directory on demand."""

    spark: SparkSession
    data_dir: str
    year: int = YEAR

    def reports(self, indicators: Sequence[str] = INDICATORS) -> DataFrame:
        """Return the year's typed reports, including duplicates."""
        raw_rows = indicator_rows(self.spark, self.data_dir, dated=False)
        return select_indicators(raw_rows, self.year, indicators)

    def values(self, indicators: Sequence[str] = INDICATORS) -> DataFrame:
        """Return distinct values per set, indicator and month, each with its ``reports`` count."""
        return (
            self.reports(indicators)
            .groupBy("set_id", "indicator", "year", "month", "value")
            .agg(count("*").alias("reports"))
        )

    def crosswalk(self) -> DataFrame:
        """Return the cleaned crosswalk, including duplicates."""
        return crosswalk(self.spark, self.data_dir)

    def set_states(self) -> DataFrame:
        """Return the distinct (set, state) pairs."""
        return set_states(self.crosswalk())

    def municipalities(self) -> DataFrame:
        """Return one row per code with its max name, max population and ``listings`` count."""
        return (
            load_population(self.spark, self.data_dir)
            .groupBy("municipality_code")
            .agg(
                F.max("municipality_name").alias("municipality_name"),
                F.max("population").alias("population"),
                count("*").alias("listings"),
            )
        )

    def links(self) -> DataFrame:
        """Return crosswalk rows with their population and per-report fan-out (``copies``)."""
        joined = splittable_join(
            self.crosswalk(), self.municipalities(), ["municipality_code"], "left"
        )
        fanout = coalesce("listings", lit(1)).alias("copies")
        return joined.select(
            "set_id", "state", "municipality_code", "population", fanout
        )

    def state_copies(self) -> DataFrame:
        """Return the per-report fan-out by set and state, including null states."""
        return (
            self.links().groupBy("set_id", "state").agg(F.sum("copies").alias("copies"))
        )

    def weather(self) -> DataFrame:
        """Return the year's weather by state and month."""
        return state_weather(station_files(self.spark, self.data_dir, self.year)).drop(
            "year"
        )


def indicator_value(indicator: str) -> Column:
    """Return ``value`` for rows of the given indicator, and null otherwise."""
    return when(col("indicator") == indicator, col("value"))


def partial_mean_aggs(indicator: str | None = None) -> list[Column]:
    """Build partial sum and count aggregates of ``value``, optionally for a single indicator."""
    value = indicator_value(indicator) if indicator else col("value")
    prefix = indicator or "value"
    return [F.sum(value).alias(f"{prefix}_sum"), count(value).alias(f"{prefix}_count")]


def pooled_mean(indicator: str | None = None) -> Column:
    """Aggregate the sums and counts from ``partial_mean_aggs`` into an overall mean."""
    prefix = indicator or "value"
    return try_divide(F.sum(f"{prefix}_sum"), F.sum(f"{prefix}_count"))


def month_bitmask() -> Column:
    """Aggregate ``month`` into a bitmask with one bit set for each month present."""
    return bit_or(call_function("shiftleft", lit(1), col("month").cast("int")))


def has_month(bitmask: Column, month: Column) -> Column:
    """Check whether a month's bit is set in a ``month_bitmask`` result."""
    return getbit(bitmask, month.cast("int")) == 1
