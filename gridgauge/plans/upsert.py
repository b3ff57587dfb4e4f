"""Incremental upserts of indicator deliveries into the current values table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    struct,
    when,
)

from gridgauge.functions.dates import year_month
from gridgauge.operators.grouping import PrepareFn, reduce_by_key
from gridgauge.operators.ordering import greatest_row
from gridgauge.operators.tasks import run_concurrently
from gridgauge.plans.current_values import (
    PRECEDENCE_COLUMNS,
    REPORT_KEY,
    LATEST_REPORT_COLUMNS,
)
from gridgauge.plans.quarantine import quarantine
from gridgauge.sources.deliveries import load_delivery_rows
from gridgauge.sources.indicators import indicator_rows, valid_reports
from gridgauge.storage import filesystem
from gridgauge.storage.tables import AtomicOverwriteTable
from gridgauge.storage.workspace import materialize, new_scratch_path

_SCHEMA = (
    "set_id string, indicator string, year bigint, month bigint, value double, set_name string, "
    "utility string, published_on date, outcome string, year_month bigint"
)
_MONTH_KEYS = ("year", "month")


def upsert_indicator_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the table, upsert the valid deliveries and return each row with its outcome."""
    base_dir = output_dir or new_scratch_path(spark, "current-values")
    store = CurrentValueStore(spark, f"{base_dir}/current_values")
    _, deliveries = run_concurrently(
        spark,
        lambda: store.start(indicator_rows(spark, data_dir), valid_reports),
        lambda: quarantine(
            materialize(load_delivery_rows(spark, data_dir)), f"{base_dir}/deliveries"
        ),
    )
    store.merge(deliveries.valid)
    return store.read()


@dataclass(frozen=True)
class CurrentValueStore:
    """Table of the highest-precedence report per key, partitioned by month.

    ``outcome`` is a key's status relative to the initial load: inserted, updated or unchanged.
    A single shuffle both deduplicates the reports and co-locates each month's rows for writing.
    """

    spark: SparkSession
    path: str

    def start(self, df: DataFrame, prepare: PrepareFn | None = None) -> None:
        """Run the initial load, unless an earlier run already completed it.

        ``df`` must contain valid reports, or ``prepare`` must transform it into valid reports.
        """
        if not filesystem.has_marker(self.spark, self.path, "STARTED"):
            select_latest = partial(greatest_row, ranked_by=PRECEDENCE_COLUMNS)
            latest = reduce_by_key(
                df, REPORT_KEY, select_latest, prepare, together=_MONTH_KEYS
            )
            self._table.replace(
                _to_storage_schema(latest.withColumn("outcome", lit("unchanged")))
            )
            filesystem.write_marker(self.spark, self.path, "STARTED")

    def merge(self, reports: DataFrame) -> None:
        """Upsert valid reports, rewriting only the affected month partitions.

        Precedence is a total order, so the merge is idempotent and independent of batching.
        """

        def upsert(existing: DataFrame) -> DataFrame:
            candidates = existing.unionByName(reports, allowMissingColumns=True)
            return _to_storage_schema(
                reduce_by_key(
                    candidates, REPORT_KEY, _resolve_upserts, together=_MONTH_KEYS
                )
            )

        self._table.revise(reports.agg(collect_set(year_month())).first()[0], upsert)

    def read(self) -> DataFrame:
        """Read the current report and outcome for each key."""
        return self._table.read().select(*REPORT_KEY, *LATEST_REPORT_COLUMNS, "outcome")

    @property
    def _table(self) -> AtomicOverwriteTable:
        return AtomicOverwriteTable(
            self.spark, self.path, _SCHEMA, "year_month", rebalance=False
        )


def _resolve_upserts(contenders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the highest-precedence report per key and set its ``outcome``.

    In the input, only rows already in the table have a non-null ``outcome``.
    """
    existing_row = struct(struct(*PRECEDENCE_COLUMNS).alias("report"), "outcome")
    latest = greatest_row(
        contenders,
        keys,
        PRECEDENCE_COLUMNS,
        incumbent=F.max(when(isnotnull("outcome"), existing_row)),
    )
    base_outcome = coalesce("incumbent.outcome", lit("inserted"))
    is_superseded = struct(*PRECEDENCE_COLUMNS) > col("incumbent.report")
    outcome = when(is_superseded & (base_outcome == "unchanged"), "updated").otherwise(
        base_outcome
    )
    return latest.withColumn("outcome", outcome)


def _to_storage_schema(df: DataFrame) -> DataFrame:
    return df.select(*REPORT_KEY, *LATEST_REPORT_COLUMNS, "outcome", year_month())
