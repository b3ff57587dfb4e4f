"""Incremental refresh of the state weather table without rereading ingested station files."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from gridgauge.defaults import HEAVY_RAIN_MM, YEAR
from gridgauge.functions.dates import year_month
from gridgauge.operators.tasks import run_concurrently
from gridgauge.plans.weather import (
    STATE_MONTH_KEYS,
    WEATHER_MEASURES,
    is_valid_weather_total,
    aggregate_file_months,
    aggregate_state_months,
    aggregate_station_months,
)
from gridgauge.sources.files import report_skipped_files, with_sizes
from gridgauge.sources.stations import distribute_station_files, read_year_files
from gridgauge.storage import filesystem
from gridgauge.storage.tables import AtomicOverwriteTable
from gridgauge.storage.workspace import materialize_with_metrics, new_scratch_path

# Cutoff for the initial load. Files modified at or after this time are late-arriving.
FIRST_RUN_AT = datetime(2026, 2, 1)

_LEDGER_SCHEMA = (
    "file_path string, reason string, state string, station string, station_code string, "
    "year bigint, month bigint, total_rain_mm double, max_gust_ms double, "
    "heavy_rain_hours bigint, run int"
)
_WEATHER_SCHEMA = (
    "state string, year bigint, month bigint, mean_rain_mm double, max_gust_ms double, "
    "heavy_rain_hours bigint, station_count bigint, first_run int, last_run int, year_month bigint"
)


def refresh_weather_from_new_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = YEAR,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Run the initial load, ingest late-arriving files and return state-months with outcomes."""
    files = read_year_files(spark, data_dir, year)
    store = WeatherStore(spark, output_dir or new_scratch_path(spark, "state-weather"))
    store.refresh(files.filter(col("modified_at") < first_run_at.isoformat()))
    store.refresh(files)
    outcome = (
        when(col("first_run") > 0, "inserted")
        .when(col("last_run") > 0, "updated")
        .otherwise("unchanged")
    )
    return store.table.read().select(
        *STATE_MONTH_KEYS, *WEATHER_MEASURES, outcome.alias("outcome")
    )


@dataclass(frozen=True)
class WeatherStore:
    """Monthly state weather table, backed by a ledger of ingested files and their monthly totals.

    Later runs read the ledger (about 12 rows per file) instead of reparsing earlier files.
    """

    spark: SparkSession
    folder: str
    heavy_rain_mm: float = HEAVY_RAIN_MM

    @property
    def table(self) -> AtomicOverwriteTable:
        """The state-month table, including the first and last run that contributed to each row."""
        path = f"{self.folder}/state_months"
        return AtomicOverwriteTable(self.spark, path, _WEATHER_SCHEMA, "year_month")

    def refresh(self, archive: DataFrame) -> None:
        """Ingest the archive files that have not been processed yet.

        The earliest new file is found from paths and modification times alone. Filtering on its
        timestamp lets the scan skip the content of all older files.
        """
        if self._finished_runs():
            modified_at = col("modified_at")
            cutoff = (
                self.new_arrivals(archive)
                .agg(F.min(modified_at).cast("string"))
                .first()[0]
            )
            archive = archive.filter(modified_at.isNull() | (modified_at >= cutoff))
        self.add(archive)

    def new_arrivals(self, archive: DataFrame) -> DataFrame:
        """Return the path and modification time of each file not yet ingested."""
        return self._not_taken(archive.select("file_path", "modified_at"))

    def add(self, files: DataFrame) -> None:
        """Ingest the files missing from the ledger and update the affected state-months."""
        run_id = len(self._finished_runs())
        if run_id:
            self._publish(run_id - 1)
            files = self._not_taken(files)
        totals = aggregate_file_months(
            distribute_station_files(with_sizes(files)), self.heavy_rain_mm
        )
        totals.write.mode("overwrite").parquet(self._run_folder(run_id))
        filesystem.write_marker(self.spark, self._run_folder(run_id))
        self._publish(run_id)

    def _publish(self, run_id: int) -> None:
        """Apply a run's ledger entries to the table, unless the run is already published."""
        if filesystem.has_marker(self.spark, self._run_folder(run_id), "PUBLISHED"):
            return
        ledger = self._ledger()
        run_entries = ledger.filter(col("run") == run_id)
        affected_keys = run_entries.filter(is_valid_weather_total()).select(
            *STATE_MONTH_KEYS
        )
        run_concurrently(
            self.spark,
            lambda: self._revise(affected_keys, ledger),
            lambda: report_skipped_files(
                run_entries,
                "station files",
                f"{self.folder}/skipped_files/run={run_id}",
            ),
        )
        filesystem.write_marker(self.spark, self._run_folder(run_id), "PUBLISHED")

    def _revise(self, affected_keys: DataFrame, ledger: DataFrame) -> None:
        """Recompute the affected state-months from the ledger, leaving other rows unchanged."""
        join_keys = list(STATE_MONTH_KEYS)
        affected_keys, metrics = materialize_with_metrics(
            affected_keys.distinct(), months=collect_set(year_month())
        )
        station_months = aggregate_station_months(
            ledger.join(affected_keys, join_keys, "semi"),
            first_run=F.min("run"),
            last_run=F.max("run"),
        )
        updates = aggregate_state_months(
            station_months, first_run=F.min("first_run"), last_run=F.max("last_run")
        )
        updates = updates.select("*", year_month())
        self.table.revise(
            metrics["months"],
            lambda existing: existing.join(
                affected_keys, join_keys, "anti"
            ).unionByName(updates),
        )

    def _not_taken(self, files: DataFrame) -> DataFrame:
        return files.join(
            self._ledger().select("file_path").distinct(), "file_path", "anti"
        )

    def _ledger(self) -> DataFrame:
        reader = self.spark.read.schema(_LEDGER_SCHEMA).option(
            "basePath", f"{self.folder}/ledger"
        )
        return reader.parquet(*self._finished_runs())

    def _finished_runs(self) -> list[str]:
        return filesystem.list_marked_folders(self.spark, self._run_folder("*"))

    def _run_folder(self, run_id: int | str) -> str:
        return f"{self.folder}/ledger/run={run_id}"
