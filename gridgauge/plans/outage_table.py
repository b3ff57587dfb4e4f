"""The outage table: one row per report and municipality served, with population and weather."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, isnotnull, size, when, xxhash64

from gridgauge.defaults import HEAVY_RAIN_MM, INDICATORS, YEAR
from gridgauge.operators.joins import Lookup, left_join
from gridgauge.operators.tasks import run_concurrently
from gridgauge.plans.dashboard_csv import (
    HEADERS,
    read_dashboard_csv,
    with_decimal_commas,
    write_dashboard_csv,
)
from gridgauge.plans.weather import STATE_MONTH_KEYS, checked_state_weather
from gridgauge.sources.crosswalk import read_crosswalk, log_fanout
from gridgauge.sources.indicators import (
    read_indicators,
    log_filter_counts,
    select_indicators,
)
from gridgauge.sources.layout import is_landed, require_source, source_path
from gridgauge.sources.population import national_population, read_population_sheets
from gridgauge.sources.stations import read_station_files
from gridgauge.storage import filesystem
from gridgauge.storage.workspace import (
    materialize_with_metrics,
    new_scratch_path,
    observe,
)

log = logging.getLogger(__name__)

OUTAGE_COLUMNS = tuple(HEADERS)
OUTAGE_SCHEMA = (
    "set_id string, set_name string, utility string, municipality_code string, "
    "municipality_name string, state string, year bigint, month bigint, indicator string, "
    "value double, population double, mean_rain_mm double, max_gust_ms double, "
    "heavy_rain_hours bigint, station_count bigint"
)

# Maps each type of lookup miss to the column it leaves null and its usual cause.
LOOKUP_MISSES = {
    "without_municipality": ("municipality_code", "their set is not in the crosswalk"),
    "without_population": (
        "population",
        "their code is not in the population workbook",
    ),
    "without_weather": (
        "mean_rain_mm",
        "their state has no station readings that month",
    ),
}


@dataclass(frozen=True)
class SourcePaths:
    """Paths to the four sources. Each is a landed ``.parquet`` table or raw files."""

    indicator_rows: str
    set_municipalities: str
    population_sheets: str
    station_files: str

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "SourcePaths":
        """Resolve the four source paths under ``data_dir``."""
        return cls(*(source_path(spark, data_dir, field.name) for field in fields(cls)))


@dataclass(frozen=True)
class OutageLookups:
    """Lookup tables used to enrich reports, each computed once with its size measured."""

    crosswalk: Lookup
    population: Lookup
    weather: Lookup

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        sources: SourcePaths,
        read_weather: Callable[[], Lookup],
    ) -> "OutageLookups":
        """Load the crosswalk, population and state weather lookups concurrently."""
        links = read_crosswalk(spark, sources.set_municipalities).drop("crosswalk_name")
        sheets = read_population_sheets(spark, sources.population_sheets)

        def build_crosswalk_lookup() -> Lookup:
            lookup = Lookup.of(links)
            log_fanout(lookup.rows)
            return lookup

        return cls(
            *run_concurrently(
                spark,
                build_crosswalk_lookup,
                partial(national_population, sheets),
                read_weather,
            )
        )

    @classmethod
    def for_year(
        cls,
        spark: SparkSession,
        sources: SourcePaths,
        year: int,
        heavy_rain_mm: float,
        skipped_dir: str | None = None,
    ) -> "OutageLookups":
        """Load the lookups for one year. Fails if that year has no readable station file."""
        files = read_station_files(spark, sources.station_files, year)
        read_weather = partial(
            checked_state_weather, files, year, heavy_rain_mm, skipped_dir
        )
        return cls.load(spark, sources, read_weather)

    def as_text(self) -> "OutageLookups":
        """Return lookups with numbers preformatted for export, to avoid formatting after fan-out."""
        lookups = (self.crosswalk, self.population, self.weather)
        return OutageLookups(
            *(
                replace(lookup, rows=with_decimal_commas(lookup.rows))
                for lookup in lookups
            )
        )

    def attach(self, reports: DataFrame) -> DataFrame:
        """Join typed reports, batch or streaming, to the lookups to produce outage table rows.

        The crosswalk is joined first because it supplies the join keys for the other two lookups.
        Each value is duplicated for every municipality, not divided among them.
        """
        enriched = left_join(reports, self.crosswalk, ["set_id"])
        enriched = left_join(enriched, self.population, ["municipality_code"])
        return left_join(enriched, self.weather, STATE_MONTH_KEYS).select(
            *OUTAGE_COLUMNS
        )


def build_outage_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = YEAR
) -> DataFrame:
    """Build the outage table from ``data_dir``, export it for the dashboard, and return it."""
    sources = SourcePaths.in_folder(spark, data_dir)
    return build(
        spark, sources, output_dir or new_scratch_path(spark, "dashboard"), year
    )


def export_dashboard_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = YEAR
) -> DataFrame:
    """Export the outage table as dashboard CSV files, and return their contents as read back."""
    export_dir = output_dir or new_scratch_path(spark, "dashboard")
    build_outage_table(spark, data_dir, export_dir, year)
    return read_dashboard_csv(spark, export_dir)


def build(
    spark: SparkSession,
    sources: SourcePaths,
    output_dir: str,
    year: int = YEAR,
    indicators: Sequence[str] = INDICATORS,
    heavy_rain_mm: float = HEAVY_RAIN_MM,
) -> DataFrame:
    """Build the outage table from the four sources, and export it to ``output_dir``.

    Every source is validated before existing output is overwritten. The job is stateless, so an
    interrupted run can simply be restarted. Skipped station files are recorded in a table at
    ``<output_dir>-skipped-files``.
    """
    paths = asdict(sources)
    run_concurrently(
        spark, *(partial(require_source, spark, paths[name], name) for name in paths)
    )
    skipped_dir = f"{filesystem.qualify_path(spark, output_dir)}-skipped-files"
    reports, lookups = run_concurrently(
        spark,
        lambda: _parse_reports(spark, sources.indicator_rows, year, indicators),
        lambda: OutageLookups.for_year(
            spark, sources, year, heavy_rain_mm, skipped_dir
        ),
    )

    observed, observation = observe(
        lookups.as_text().attach(with_decimal_commas(reports)),
        rows=count("*"),
        indicators=size(collect_set("indicator")),
        states=size(collect_set(when(isnotnull("state"), xxhash64("state")))),
        **{
            miss_type: count("*") - count(column)
            for miss_type, (column, _) in LOOKUP_MISSES.items()
        },
    )
    write_dashboard_csv(observed, output_dir)
    write_metrics = observation.get
    warn_on_lookup_misses(write_metrics)
    log.info(
        "Wrote %d rows, %d indicators and %d states to %s",
        write_metrics["rows"],
        write_metrics["indicators"],
        write_metrics["states"],
        output_dir,
    )
    return lookups.attach(reports)


def rebalance_for_write(reports: DataFrame) -> DataFrame:
    """Rebalance reports across partitions, and thus output files, before the join fan-out.

    One year occupies only a few input splits, and the narrow reports are far cheaper to
    shuffle than the wide rows are to write.
    """
    return reports.hint("rebalance", "set_id", "indicator", "month")


def warn_on_lookup_misses(miss_counts: Mapping[str, int]) -> None:
    """Log one warning for each type of lookup miss that occurred."""
    for miss_type, (_, cause) in LOOKUP_MISSES.items():
        if miss_counts[miss_type]:
            log.warning(
                "%d rows %s; most likely %s",
                miss_counts[miss_type],
                miss_type.replace("_", " "),
                cause,
            )


def _parse_reports(
    spark: SparkSession, path: str, year: int, indicators: Sequence[str]
) -> DataFrame:
    """Materialize the year's reports in one scan, for both the export and the returned table."""
    raw_rows = read_indicators(spark, path, dated=False)
    count_expr = count("*")
    if is_landed(path):
        # Parquet metadata has the row count, and observing the scan would block year pushdown.
        rebalanced = rebalance_for_write(select_indicators(raw_rows, year, indicators))
        (reports, metrics), input_count = (
            materialize_with_metrics(rebalanced, kept=count_expr),
            raw_rows.count(),
        )
    else:
        raw_rows, observation = observe(raw_rows, read=count("*"))
        reports, metrics = materialize_with_metrics(
            select_indicators(raw_rows, year, indicators), kept=count_expr
        )
        reports = rebalance_for_write(reports)
        input_count = observation.get["read"]
    log_filter_counts(input_count, metrics["kept"], year)
    return reports
