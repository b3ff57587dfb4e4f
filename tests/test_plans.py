"""Tests for physical plan structure and job behaviour on empty inputs."""

import re

import pytest

from gridgauge.jobs import JOBS
from gridgauge.plans import continuity, current_values, outage_table, states, weather
from tests.support.building import (
    POPULATION_HEADER,
    make_file_rows,
    make_sheet_rows,
    make_station_file,
    make_municipality_rows,
    write_tables,
    make_xlsx_file,
)
from tests.support.running import run_jobs_concurrently


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture(scope="module")
def barren_dir(tmp_path_factory):
    """Write the minimum input the loaders require: a population table and one file of each kind."""
    return write_tables(
        tmp_path_factory.mktemp("barren"),
        indicator_rows=[],
        indicator_files=[],
        set_municipalities=[],
        population_sheets=make_sheet_rows(
            "a.xls", 0, "M", [POPULATION_HEADER, *make_municipality_rows(500)]
        ),
        regional_workbooks=make_file_rows({"a.xlsx": make_xlsx_file({"M": []})}),
        station_files=make_file_rows(
            {"2025/a.csv": make_station_file("AA", "A", "A1", [])}
        ),
        station_feed=[],
        feed_stations=[],
        municipality_locations=[],
    )


@pytest.fixture(scope="module")
def barren_results(request, spark, barren_dir):
    yield from run_jobs_concurrently(
        request, lambda job: job(spark, barren_dir).collect()
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_handles_empty_input(barren_results, job):
    expected_row_counts = {
        "load_population": 500,
        "unmatched_join_keys": 500,
        "weather_indicator_correlations": 24,
        "workbook_header_candidates": 1,
        "population_load_audit": 1,
        "station_catalog": 1,
        "source_file_ledger": 2,
        "station_file_layouts": 1,
        "indicator_filter_audit": 1,
        "crosswalk_fanout_profile": 1,
        "weather_coverage": 1,
        "join_miss_audit": 1,
        "output_summary": 1,
        "population_vs_duration": 1,
    }
    assert len(barren_results[job].result()) == expected_row_counts.get(job.__name__, 0)


def test_small_lookups_are_joined_without_a_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(outage_table.build_outage_table(spark, sample_dir))
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", plan)) == 3
    assert not re.search(r"\bExchange", plan)


def test_station_scan_pushes_down_filter_and_avoids_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(weather.station_month_weather(spark, sample_dir))
    assert "StringStartsWith(file_path,2025/)" in plan
    assert not re.search("Python|Arrow|Pandas", plan)


def test_ranking_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(states.rank_states_by_duration(spark, sample_dir))
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "value_text" in read_schemas
    assert not re.search("set_name|utility|published_text|crosswalk_name", read_schemas)


def test_year_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(states.consumer_weighted_state_means(spark, sample_dir, year=2024))
    assert re.search(
        r"PushedFilters: .*Not\(In\(year_text, \[2020,2021,2022,2023,2025,", plan
    )


def test_hot_keys_are_reduced_before_shuffle(spark, sample_dir, plan_of):
    assert "partial_max" in plan_of(
        current_values.current_indicator_values(spark, sample_dir)
    )
    top_ten_df = continuity.worst_sets_per_state(spark, sample_dir)
    assert "row_number(), 10, Partial" in plan_of(top_ten_df)
