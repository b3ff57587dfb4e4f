"""Tests for incremental writes and failure recovery in batch jobs that maintain tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from gridgauge.errors import ReconciliationError, SetupError
from gridgauge.operators import grouping
from gridgauge.plans import quarantine
from gridgauge.plans.backfill import backfill
from gridgauge.plans.outage_table import SourcePaths
from gridgauge.plans.upsert import CurrentValueStore, upsert_indicator_deliveries
from gridgauge.plans.weather_refresh import WeatherStore, refresh_weather_from_new_files
from gridgauge.sources.indicators import valid_reports
from gridgauge.sources.layout import FILE_SCHEMA, SCHEMAS
from gridgauge.sources.stations import read_year_files
from gridgauge.storage import workspace
from gridgauge.storage.tables import AtomicOverwriteTable, create_local_dataframe
from tests.support.building import make_file_rows, make_indicator_row, make_station_file
from tests.support.comparing import assert_matches_definition, assert_rows_equal
from tests.support.running import stop_after_write


def list_data_files(directory: Path) -> set[Path]:
    """Return Parquet file paths. Spark names files uniquely, so equal paths imply no rewrite."""
    files = set(directory.rglob("*.parquet"))
    assert files
    return files


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_scratch_path(
        spark, "scratch"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_revision_is_atomic_and_written_once(spark, tmp_path):
    table = AtomicOverwriteTable(spark, str(tmp_path), "n int, part int", "part")
    rows = [(1, 1), (2, 1), (3, 2)]
    table.replace(create_local_dataframe(spark, [*rows, (4, 3)], table.schema))
    with stop_after_write(1):
        table.revise([1, 2], lambda df: df.filter("n = 1"))
    # Simulate a crash mid-write with an intentionally truncated manifest.
    (tmp_path / "_manifest-0.json").write_text('{"slots": {"1"')
    assert_rows_equal(table.read(), [*rows, (4, 3)])

    files_before = list_data_files(tmp_path)
    table.revise([1, 2], lambda df: df.filter("n = 2"))
    assert_rows_equal(table.read(), [(2, 1), (4, 3)])
    assert len(list_data_files(tmp_path) - files_before) == 1


def test_quarantine_reconciliation_detects_missing_rows(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        quarantine, "valid_reports", lambda df: valid_reports(df).limit(1)
    )
    with pytest.raises(ReconciliationError):
        quarantine.quarantine_indicator_rows(spark, awkward_dir)


def test_large_current_value_store_shuffles_once_per_write(
    spark, tmp_path, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def count_shuffles_and_write(writer, path):
        writer._df.explain()
        shuffle_counts.append(capsys.readouterr().out.count("Exchange"))
        original_write(writer, path)

    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
    rows = [make_indicator_row(str(n), "DEC", 2025, 1 + n % 2, "1") for n in range(600)]
    reports_df = valid_reports(
        create_local_dataframe(spark, rows, SCHEMAS["indicator_rows"])
    )
    store = CurrentValueStore(spark, str(tmp_path))
    store.start(reports_df)
    store.merge(reports_df)
    assert shuffle_counts == [1, 1] and store.read().count() == 600


def test_upsert_result_is_unchanged_with_small_tasks(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 200)
    merged_df = upsert_indicator_deliveries(spark, awkward_dir, str(tmp_path))
    assert_matches_definition(merged_df, "values_after_deliveries", awkward_dir)


def test_file_count_scales_with_month_partition_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 200)
    rows = [
        make_indicator_row(str(n), "DEC", 2025, 1 if n < 10 else 2, "1")
        for n in range(1600)
    ]
    store = CurrentValueStore(spark, str(tmp_path))
    store.start(
        valid_reports(create_local_dataframe(spark, rows, SCHEMAS["indicator_rows"]))
    )
    assert len(list_data_files(tmp_path / "year_month=202501")) == 1
    assert len(list_data_files(tmp_path / "year_month=202502")) >= 8


@pytest.mark.parametrize(
    "batches", [[[0, 1, 2, 3]], [[3], [2], [1], [0]], [[0, 2], [1, 3], [0, 2]]]
)
def test_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, tmp_path, batches
):
    def make_reports(rows):
        return valid_reports(
            create_local_dataframe(spark, rows, SCHEMAS["indicator_rows"])
        )

    incoming_rows = [
        make_indicator_row("corrected", "DEC", 2025, 2, "0,5", published="2026-03-01"),
        make_indicator_row("stale", "DEC", 2025, 2, "9", published="2025-03-01"),
        make_indicator_row("new", "DEC", 2026, 3, "7", published=None),
        make_indicator_row("new", "DEC", 2026, 3, "2", published="2026-04-01"),
    ]
    initial_keys = [("corrected", 2), ("stale", 2), ("aside", 1)]
    store = CurrentValueStore(spark, str(tmp_path / "values"))
    store.start(
        make_reports(
            [
                make_indicator_row(set_id, "DEC", 2025, month, "1")
                for set_id, month in initial_keys
            ]
        )
    )
    january_files = list_data_files(tmp_path / "values/year_month=202501")
    for batch in batches:
        store.merge(make_reports([incoming_rows[index] for index in batch]))
    assert_rows_equal(
        store.read().select("set_id", "value", "outcome"),
        [
            ("corrected", 0.5, "updated"),
            ("stale", 1.0, "unchanged"),
            ("aside", 1.0, "unchanged"),
            ("new", 2.0, "inserted"),
        ],
    )
    assert list_data_files(tmp_path / "values/year_month=202501") == january_files


@pytest.mark.parametrize(
    "job, name, stops",
    [
        (upsert_indicator_deliveries, "values_after_deliveries", [1, 4, 4]),
        (refresh_weather_from_new_files, "refreshed_weather", [1, 2, 3, 2, 3]),
    ],
)
def test_job_recovers_from_repeated_interruptions(
    spark, awkward_dir, tmp_path, job, name, stops
):
    for write_count in stops:
        with stop_after_write(write_count):
            job(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_definition(
            job(spark, awkward_dir, str(tmp_path)), name, awkward_dir
        )


def test_refresh_parses_only_new_files(spark, tmp_path):
    def add_files(files: dict[str, bytes]) -> None:
        store.add(create_local_dataframe(spark, make_file_rows(files), FILE_SCHEMA))

    store = WeatherStore(spark, str(tmp_path))
    add_files({})
    add_files(
        {
            "2025/a.csv": make_station_file(
                "AA", "A", "A1", ["2025/1/1;;1;3", "2025/2/1;;2;3"]
            )
        }
    )
    january_files = list_data_files(tmp_path / "state_months/year_month=202501")
    add_files(
        {
            "2025/a.csv": make_station_file("AA", "A", "A1", ["2025/1/1;;999;999"]),
            "2025/late.csv": make_station_file("AA", "A", "A1", ["2025/2/2;;10;"]),
        }
    )
    assert_rows_equal(
        store.table.read().select(
            "month", "mean_rain_mm", "max_gust_ms", "station_count"
        ),
        [(1, 1.0, 3.0, 1), (2, 12.0, 3.0, 1)],
    )
    assert list_data_files(tmp_path / "state_months/year_month=202501") == january_files


def test_detects_new_files_without_reading_content(spark, awkward_dir, tmp_path):
    store = WeatherStore(spark, str(tmp_path))
    archive_df = read_year_files(spark, awkward_dir, 2025)
    store.add(archive_df.filter("file_path != '2025/2.csv'"))
    new_files_df = store.new_arrivals(archive_df)
    assert (
        "file_bytes" not in new_files_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(new_files_df.select("file_path"), [("2025/2.csv",)])


def test_backfill_resumes_and_rebuilds_by_year(spark, awkward_dir, tmp_path):
    sources = SourcePaths.in_folder(spark, awkward_dir)
    output_dir = str(tmp_path)
    backfill(spark, sources, output_dir, years=[2023, 2024])
    committed_files = list_data_files(tmp_path / "year=2023")
    # Simulate an interrupted commit: the year has data files but no completion marker.
    (tmp_path / "year=2024/_COMPLETE").unlink()
    uncommitted_files = list_data_files(tmp_path / "year=2024")
    assert_matches_definition(
        backfill(spark, sources, output_dir), "outages_of_all_years", awkward_dir
    )
    assert list_data_files(tmp_path / "year=2023") == committed_files
    assert list_data_files(tmp_path / "year=2024").isdisjoint(uncommitted_files)

    files_before = list_data_files(tmp_path)
    assert backfill(spark, SourcePaths(*["nowhere"] * 4), output_dir).count() > 0
    rebuilt_df = backfill(
        spark, sources, output_dir, years=[2023], rebuild=True, indicators=["NONE"]
    )
    assert files_before - list_data_files(tmp_path) == committed_files
    assert_rows_equal(rebuilt_df.select("year").distinct(), [(2024,), (2025,)])
