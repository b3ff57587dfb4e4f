"""Check that analysis jobs detect injected patterns without false positives."""

import pytest

from gridgauge.plans.live_rain import check_rain_gauges, peak_24_hour_rain
from gridgauge.plans.rain_indices import station_rain_indices
from gridgauge.plans.source_quality import utility_reporting_delays
from gridgauge.plans.states import state_ranks_with_decimal_points
from gridgauge.plans.trends import set_duration_trends, state_change_breakdown
from tests.support.building import (
    timestamp_at_hour,
    make_file_rows,
    live_station,
    make_feed_message,
    make_indicator_row,
    make_station_file,
    write_tables,
)
from tests.support.comparing import assert_rows_equal


def links(**sets_by_state: list[str]) -> list[tuple]:
    return [
        (set_id, "1", "Vila", state)
        for state, set_ids in sets_by_state.items()
        for set_id in set_ids
    ]


def test_seasonality_is_not_reported_as_trend(spark, tmp_path):
    def make_history(set_id: str, growth_factor: float, months: range) -> list[tuple]:
        return [
            make_indicator_row(
                set_id,
                "DEC",
                2022 + year,
                month + 1,
                (5 + 3 * month) * growth_factor**year - 1,
            )
            for year, month in (divmod(month_index, 12) for month_index in months)
        ]

    rows = [
        *make_history("seasonal", 1.0, range(9, 39)),
        *make_history("worse", 1.2, range(36)),
        *make_history("better", 0.8, range(36)),
        *make_history("too new", 2.0, range(22)),
    ]
    trends = set_duration_trends(spark, write_tables(tmp_path, indicator_rows=rows))
    assert_rows_equal(
        trends.select("set_id", "yearly_factor", "trend"),
        [
            ("seasonal", 1.0, "unclear"),
            ("worse", 1.2, "worsening"),
            ("better", 0.8, "improving"),
        ],
    )


def test_change_breakdown_isolates_each_effect(spark, tmp_path):
    values_by_set = {
        "steady": {2024: (1, 100), 2025: (1, 100)},
        "worse": {2024: (1, 100), 2025: (5, 100)},
        "grown": {2024: (5, 100), 2025: (5, 300)},
        "new": {2025: (7, 100)},
    }
    rows = [
        make_indicator_row(set_id, indicator, year, 1, value)
        for set_id, values_by_year in values_by_set.items()
        for year, values in values_by_year.items()
        for indicator, value in zip(["DEC", "NumCon"], values)
    ]
    crosswalk_rows = links(
        AA=["steady", "worse"], BB=["steady", "grown"], CC=["steady", "new"], DD=["new"]
    )
    data_dir = write_tables(
        tmp_path, indicator_rows=rows, set_municipalities=crosswalk_rows
    )
    assert_rows_equal(
        state_change_breakdown(spark, data_dir),
        [
            ("AA", 2, 1.0, 3.0, 2.0, 0.0, 0.0),
            ("BB", 2, 3.0, 4.0, 0.0, 1.0, 0.0),
            ("CC", 1, 1.0, 4.0, 0.0, 0.0, 3.0),
            ("DD", 0, None, 7.0, None, None, None),
        ],
    )


def test_single_decimal_separator_error_changes_state_ranking(spark, tmp_path):
    rows = [
        make_indicator_row("a", "DEC", 2025, 1, "1.57"),
        make_indicator_row("b", "DEC", 2025, 1, "9,5"),
    ]
    crosswalk_rows = links(AA=["a"], BB=["b"])
    data_dir = write_tables(
        tmp_path, indicator_rows=rows * 2, set_municipalities=crosswalk_rows
    )
    assert_rows_equal(
        state_ranks_with_decimal_points(spark, data_dir),
        [("AA", 1, 157.0, 1, 1.57, 2), ("BB", 0, 9.5, 2, 9.5, 1)],
    )


def test_decimal_separator_error_and_correction_are_deduplicated(spark, tmp_path):
    rows = [
        make_indicator_row("a", "DEC", 2025, *month_value)
        for month_value in [(1, "1.57"), (1, "1,57"), (2, "10")]
    ]
    data_dir = write_tables(
        tmp_path, indicator_rows=rows, set_municipalities=links(AA=["a"])
    )
    assert_rows_equal(
        state_ranks_with_decimal_points(spark, data_dir),
        [("AA", 1, 56.19, 1, 5.785, 1)],
    )


def test_reporting_delay_is_attributed_to_first_publishing_utility(spark, tmp_path):
    rows = [
        make_indicator_row("corrected", "DEC", 2025, 1, "1", "2025-03-03", utility="B"),
        make_indicator_row("corrected", "DEC", 2025, 1, "2", "2025-08-10", utility="A"),
        make_indicator_row(
            "a day late", "DEC", 2025, 1, "1", "2025-03-04", utility="D"
        ),
        make_indicator_row(
            "a day late", "DEC", 2025, 1, "1", "2025-03-04", utility="C"
        ),
        make_indicator_row("undated", "DEC", 2025, 1, "1", None, utility="E"),
        make_indicator_row("unsigned", "DEC", 2025, 1, "1", utility=None),
    ]
    assert_rows_equal(
        utility_reporting_delays(spark, write_tables(tmp_path, indicator_rows=rows)),
        [("B", 2025, 1, 31.0, 31, 0, 1), ("C", 2025, 1, 32.0, 32, 1, 0)],
    )


def test_rain_indices_exclude_duplicates_sentinels_and_incomplete_days(spark, tmp_path):
    rain_by_day = {
        1: [",2"] * 5,
        2: ["25"],
        3: ["50", *["-9999"] * 5],
        4: ["2"],
        5: [],
        6: [",9"],
    }
    lines = [
        f"2025/3/{day};{hour:02}:00;{rain};1"
        for day, hourly_rain in rain_by_day.items()
        for hour, rain in zip(range(24), hourly_rain + ["0"] * 24)
    ]
    files = make_file_rows(
        {"2025/a.csv": make_station_file("AA", "A", "A1", lines * 2)}
    )
    indices = station_rain_indices(spark, write_tables(tmp_path, station_files=files))
    assert_rows_equal(indices, [("A1", 5, 28.9, 3, 1, 25.0, 28.0, 2, 2)])


@pytest.mark.parametrize(
    "rain, verdict", [(0, "too_dry"), (3, "plausible"), (5, "too_wet")]
)
def test_rain_gauge_is_validated_against_neighbours(spark, tmp_path, rain, verdict):
    # The station under test reports every other hour and is far from the other four.
    readings = [("T", hour, str(rain)) for hour in range(0, 48, 2)]
    readings += [(code, hour, "1") for code in "ABCD" for hour in range(48)]
    data_dir = write_tables(
        tmp_path,
        station_feed=[
            make_feed_message(message_id, *reading)
            for message_id, reading in enumerate(readings)
        ],
        feed_stations=[live_station("T", latitude="1"), *map(live_station, "ABCD")],
    )
    checks = check_rain_gauges(spark, data_dir).drop("month_start")
    neighbour_rows = [(code, 2, 48.0, 48.0, "plausible") for code in "ABCD"]
    assert_rows_equal(checks, [("T", 2, 24.0 * rain, 24.0, verdict), *neighbour_rows])


def test_peak_rain_window_extends_exactly_23_hours_into_previous_month(spark, tmp_path):
    messages = [
        make_feed_message(1, "T", -24, "100"),
        make_feed_message(2, "T", -23, "5"),
        make_feed_message(3, "T", 0, "1"),
    ]
    peaks = peak_24_hour_rain(spark, write_tables(tmp_path, station_feed=messages))
    assert_rows_equal(
        peaks,
        [
            ("T", 2024, 12, timestamp_at_hour(-23), 105.0, 2),
            ("T", 2025, 1, timestamp_at_hour(0), 6.0, 2),
        ],
    )
