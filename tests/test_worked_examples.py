"""Jobs on inputs small enough to work out by hand, with their ties, nulls and boundaries."""

import math
from datetime import date

import pytest

from gridgauge.plans import (
    anomalies,
    audits,
    backfill,
    continuity,
    current_values,
    dashboard,
    live_rain,
    local_conditions,
    municipalities,
    report_history,
    service_areas,
    source_quality,
    states,
    variance,
    weather,
    weather_effects,
    weather_quality,
)
from gridgauge.sources import population, stations
from tests.support.building import (
    POPULATION_HEADER,
    timestamp_at_hour,
    make_file_rows,
    live_station,
    make_feed_message,
    make_indicator_row,
    make_sheet_rows,
    make_station_file,
    write_tables,
)
from tests.support.comparing import assert_rows_equal, collect_rows
from tests.support.running import run_jobs_concurrently

KM_PER_DEGREE = 6371 * math.pi / 180
# Rows that make a sheet long enough to be accepted, and have no population to load.
PADDING_ROWS = [["ZZ", "99", "1", "Vila", "-"]] * 500


def make_indicator_rows_by_set(indicator, month=1, year=2025, utility="U", **by_set):
    return [
        make_indicator_row(s, indicator, year, month, value, utility=utility)
        for s, value in by_set.items()
    ]


def make_monthly_indicator_rows(set_id, indicator, values, year=2025):
    """One report a month from January on; ``None`` leaves a month out."""
    months = [
        (year + number // 12, number % 12 + 1, value)
        for number, value in enumerate(values)
    ]
    return [
        make_indicator_row(set_id, indicator, *month)
        for month in months
        if month[-1] is not None
    ]


def make_municipality_code(town):
    return town and f"43{town:05}"


def make_set_municipality_rows(*links):
    return [
        (set_id, make_municipality_code(town), "Vila", state)
        for set_id, town, state in links
    ]


def make_population_sheet(*towns):
    rows = [["RS", "43", str(town), f"Vila {town}", str(size)] for town, size in towns]
    return make_sheet_rows(
        "national.xls", 0, "M", [POPULATION_HEADER, *rows, *PADDING_ROWS]
    )


def make_monthly_station_file(state, name, rains, **options):
    """A station file with one reading a month from January on; ``None`` leaves a month out."""
    lines = [
        f"2025/{m}/1;;{rain};3"
        for m, rain in enumerate(rains, start=1)
        if rain is not None
    ]
    return {f"2025/{name}.csv": make_station_file(state, name, name, lines, **options)}


def make_rainfall_file_rows(**by_state):
    return [
        row
        for state, rains in by_state.items()
        for row in make_file_rows(make_monthly_station_file(state, state, rains))
    ]


def make_hourly_station_file(name, hours, rain="1"):
    lines = [f"{timestamp_at_hour(hour):%Y/%m/%d;%H:00};{rain};3" for hour in hours]
    return make_station_file("AA", name, name, lines)


def month_start(year, month):
    return date(year, month, 1)


EXAMPLES = {}


def example(job, expected, **tables):
    EXAMPLES[job] = ({"population_sheets": make_population_sheet(), **tables}, expected)


example(
    states.rank_states_by_frequency,
    indicator_rows=[
        *make_indicator_rows_by_set("FEC", a=1, b=7, c=4.0000001, d=0, lost=9),
        *make_indicator_rows_by_set("FEC", a=1),
        *make_indicator_rows_by_set("FEC", a=4),
    ],
    set_municipalities=make_set_municipality_rows(
        ("a", 1, "AA"),
        ("a", 2, "AA"),
        ("b", 1, "AA"),
        ("b", 3, "aa"),
        ("c", 4, "BB"),
        ("d", 5, "CC"),
    ),
    expected=[
        ("aa", 1, 7.0, 1, 7.0),
        ("AA", 2, 4.0, 2, 19 / 7),
        ("BB", 2, 4.0000001, 1, 4.0000001),
        ("CC", 4, 0.0, 1, 0.0),
    ],
)
example(
    states.state_scorecard,
    indicator_rows=make_indicator_rows_by_set("DEC", a=2, b=2)
    + make_indicator_rows_by_set("FEC", a=1)
    + make_indicator_rows_by_set("NumCon", 2, a=9, c=9),
    set_municipalities=make_set_municipality_rows(
        ("a", 1, "AA"),
        ("a", 2, "AA"),
        ("b", 9, "BB"),
        ("c", 1, "CC"),
        ("silent", 3, "AA"),
    ),
    population_sheets=make_population_sheet((1, 50), (1, 100), (2, 400), (3, 9000)),
    station_files=make_rainfall_file_rows(AA=[10, 30, 500], CC=[7]),
    expected=[
        ("AA", 2.0, 1, 1.0, 1, 20.0, 250.0),
        ("BB", 2.0, 1, None, None, None, None),
        ("CC", None, None, None, None, None, 100.0),
    ],
)
example(
    states.state_rank_sensitivity,
    indicator_rows=make_indicator_rows_by_set("DEC", a=1, b=9, c=4, d=4)
    + make_indicator_rows_by_set("NumCon", a=10, b=90, c=5),
    set_municipalities=make_set_municipality_rows(
        ("a", 1, "AA"), ("a", 2, "AA"), ("b", 1, "AA"), ("c", 3, "BB"), ("d", 4, "CC")
    ),
    expected=[("AA", 1, 3, 1, 2), ("BB", 2, 1, 2, 1), ("CC", 2, 1, None, 1)],
)
example(
    states.state_year_over_year,
    indicator_rows=[
        *make_indicator_rows_by_set("DEC", 1, 2024, a=2, b=0),
        *make_indicator_rows_by_set("DEC", a=2, b=4, new=9),
        *make_indicator_rows_by_set("DEC", 1, 2023, new=1),
    ],
    set_municipalities=make_set_municipality_rows(
        ("a", 1, "AA"), ("b", 1, "AA"), ("b", 2, "BB"), ("new", 1, "AA")
    ),
    expected=[
        ("AA", "DEC", 2025, 1, 2, 3.0, 1.0, 3.0, 1),
        ("BB", "DEC", 2025, 1, 1, 4.0, 0.0, None, 1),
    ],
)
example(
    weather_effects.rain_vs_frequency,
    indicator_rows=[
        *make_indicator_rows_by_set("FEC", a=0, b=1, c=3, d=2, dry=9),
        *make_indicator_rows_by_set("FEC", 2, a=1.5),
        *make_indicator_rows_by_set("FEC", 3, a=99),
    ],
    set_municipalities=make_set_municipality_rows(
        ("a", 1, "AA"),
        ("a", 2, "AA"),
        ("b", 1, "AA"),
        ("c", 1, "BB"),
        ("d", 1, "CC"),
        ("dry", 1, "DD"),
    ),
    station_files=make_rainfall_file_rows(AA=[5, 15], BB=[20], CC=[30]),
    expected=[
        ("AA", 2, 10.0, 1.0, 3, 0.5, 0.05),
        ("BB", 1, 20.0, 3.0, 3, 0.5, 0.05),
        ("CC", 1, 30.0, 2.0, 3, 0.5, 0.05),
    ],
)
example(
    weather_effects.rain_effect_within_states,
    indicator_rows=[
        *make_monthly_indicator_rows("a", "DEC", [1, 3, 2, 99]),
        *make_monthly_indicator_rows("a", "FEC", [2, 2]),
        *make_monthly_indicator_rows("a", "DECXN", [1]),
    ],
    set_municipalities=make_set_municipality_rows(("a", 1, "AA")),
    station_files=make_rainfall_file_rows(AA=[10, 20, 30]),
    expected=[
        ("AA", "DEC", 3, 0.5, 5.0),
        ("AA", "FEC", 2, None, 0.0),
        ("AA", "DECXN", 1, None, None),
    ],
)
example(
    weather_effects.weather_indicator_correlations,
    indicator_rows=make_monthly_indicator_rows("a", "DEC", [1, 3, 2]),
    set_municipalities=make_set_municipality_rows(("a", 1, "AA")),
    station_files=make_rainfall_file_rows(AA=[10, 20, 30]),
    expected=[
        ("DEC", "mean_rain_mm", 0, 3, 0.5),
        ("DEC", "mean_rain_mm", 1, 2, -1.0),
        ("DEC", "max_gust_ms", 0, 3, None),
        ("DEC", "max_gust_ms", 1, 2, None),
        ("DEC", "heavy_rain_hours", 0, 3, None),
        ("DEC", "heavy_rain_hours", 1, 2, None),
        *(
            (indicator, measure, lag, 0, None)
            for indicator in ("FEC", "DECXN", "FECXN")
            for measure in ("mean_rain_mm", "max_gust_ms", "heavy_rain_hours")
            for lag in (0, 1)
        ),
    ],
)
example(
    weather_effects.external_cause_share,
    indicator_rows=[
        *make_indicator_rows_by_set("DEC", a=1, b=3, partial=9),
        *make_indicator_rows_by_set("DECXN", a=5, b=1, partial=9),
        *make_indicator_rows_by_set("FEC", a=0, b=0),
        *make_indicator_rows_by_set("FECXN", a=1, b=0),
    ],
    set_municipalities=make_set_municipality_rows(
        ("a", 1, "AA"), ("b", 1, "AA"), ("a", 2, "BB"), ("partial", 1, "AA")
    ),
    station_files=make_rainfall_file_rows(AA=[10]),
    expected=[("AA", 1, 2, 1.5, None, 10.0, 3.0), ("BB", 1, 1, 5.0, None, None, None)],
)
example(
    municipalities.municipality_outage_profile,
    indicator_rows=make_indicator_rows_by_set("DEC", a=2, b=4) * 2
    + make_indicator_rows_by_set("FEC", a=0, b=3)
    + make_indicator_rows_by_set("NumCon", c=1),
    set_municipalities=make_set_municipality_rows(
        ("a", 1, "AA"), ("b", 1, "AA"), ("c", 1, "AA"), ("a", 2, None), ("a", 2, "AA")
    ),
    population_sheets=make_population_sheet((1, 50), (1, 100)),
    expected=[
        (make_municipality_code(1), "Vila 1", 100.0, 3, 3.0, 1.5, 2.0),
        (make_municipality_code(2), None, None, 1, 2.0, 0.0, None),
    ],
)
example(
    municipalities.population_vs_duration,
    indicator_rows=make_indicator_rows_by_set("DEC", a=1, b=3, c=2, d=99)
    + make_indicator_rows_by_set("FEC", e=1),
    set_municipalities=make_set_municipality_rows(
        *((set_id, town, "AA") for town, set_id in enumerate("abcde", 1))
    ),
    population_sheets=make_population_sheet((1, 0), (2, 100), (3, 200), (5, 7)),
    expected=[(3, 0.5, 0.005, -1.0)],
)
example(
    municipalities.duration_by_population_band,
    indicator_rows=make_indicator_rows_by_set(
        "DEC", a=1, b=2, c=3, d=10, e=5, f=6, g=9
    ),
    set_municipalities=make_set_municipality_rows(
        *((set_id, town, "AA") for town, set_id in enumerate("abcdefg", 1))
    ),
    population_sheets=make_population_sheet(
        *enumerate([4999, 5000, 6000, 19_999, 0, 500_000, -1], 1)
    ),
    expected=[
        (0, 2, 4999.0, 3.0, 3.0),
        (5000, 3, 30_999.0, 5.0, 3.0),
        (500_000, 1, 5e5, 6.0, 6.0),
    ],
)
example(
    source_quality.inconsistent_set_months,
    indicator_rows=[
        *make_indicator_rows_by_set("DEC", 2, edge=672, long=673, odd=1),
        *make_indicator_rows_by_set("DECXN", 2, edge=672, odd=2),
        *make_indicator_rows_by_set("FEC", 2, odd=0, empty=1),
        *make_indicator_rows_by_set("FECXN", 2, empty=2, negative=-1),
        *make_indicator_rows_by_set("NumCon", 2, empty=0),
    ],
    expected=[
        ("long", 2025, 2, "longer_than_the_month", 673.0, None, None, None, None),
        ("odd", 2025, 2, "external_hours_exceed_total", 1.0, 0.0, 2.0, None, None),
        ("odd", 2025, 2, "hours_without_outages", 1.0, 0.0, 2.0, None, None),
        ("empty", 2025, 2, "external_outages_exceed_total", None, 1.0, None, 2.0, 0.0),
        ("empty", 2025, 2, "outages_without_consumers", None, 1.0, None, 2.0, 0.0),
        ("negative", 2025, 2, "negative_figure", None, None, None, -1.0, None),
    ],
)
example(
    source_quality.duplicate_station_files,
    station_files=make_file_rows(
        dict.fromkeys(
            ["2025/b.csv", "2025/a.csv", "2025/c.CSV", "2024/a.csv", "2025/d.txt"],
            b"same",
        )
        | {"2025/other.csv": b"same ", "2025/empty.csv": b"", "2025/empty too.csv": b""}
    ),
    expected=[("2025/b.csv", "2025/a.csv", 3), ("2025/c.CSV", "2025/a.csv", 3)],
)
example(
    current_values.set_month_measures,
    indicator_rows=[
        *make_indicator_rows_by_set("DEC", utility=None, a=0),
        *make_indicator_rows_by_set("FECXN", utility="First", a=-1),
        *make_indicator_rows_by_set("NumCon", utility="Later", a=5),
        *make_indicator_rows_by_set("FECIP", b=1),
        make_indicator_row("a", "NumCon", 2025, 1, 9, published="2025-02-01"),
    ],
    expected=[("a", 2025, 1, "First", 0.0, None, None, -1.0, 5.0)],
)
example(
    continuity.annual_set_continuity,
    indicator_rows=[
        *make_monthly_indicator_rows("a", "DEC", [6, 1]),
        *make_monthly_indicator_rows("a", "FEC", [2, 0, 4]),
        *make_indicator_rows_by_set("NumCon", 4, utility="New", a=10),
        *make_indicator_rows_by_set("NumCon", 5, utility=None, a=20, b=1),
    ],
    expected=[
        ("a", 2025, "New", 7.0, 6.0, 2, 15.0, 3.0),
        ("b", 2025, None, None, None, 0, 1.0, None),
    ],
)
example(
    continuity.rolling_twelve_month_continuity,
    indicator_rows=make_monthly_indicator_rows(
        "a", "DEC", [1, *[None] * 10, 2, 4], 2024
    )
    + make_indicator_rows_by_set("FEC", 1, 2024, a=8),
    expected=[
        ("a", 2024, 1, 1.0, 8.0, 1, 1),
        ("a", 2024, 12, 3.0, 8.0, 2, 1),
        ("a", 2025, 1, 6.0, None, 2, 0),
    ],
)
example(
    continuity.utility_continuity_rollup,
    indicator_rows=[
        row
        for indicator, a, b, c in [
            ("DEC", 1, 5, 9),
            ("FEC", 2, 6, 9),
            ("NumCon", 30, 10, 0),
        ]
        for row in make_indicator_rows_by_set(indicator, 3, a=a, c=c)
        + make_indicator_rows_by_set(indicator, 4, utility="u", b=b)
    ],
    expected=[
        ("utility_quarter", "U", 2025, 1, 1, 1.0, 2.0),
        ("utility_quarter", "u", 2025, 2, 1, 5.0, 6.0),
        ("utility_year", "U", 2025, None, 1, 1.0, 2.0),
        ("utility_year", "u", 2025, None, 1, 5.0, 6.0),
        ("national_quarter", None, 2025, 1, 1, 1.0, 2.0),
        ("national_quarter", None, 2025, 2, 1, 5.0, 6.0),
        ("national_year", None, 2025, None, 2, 2.0, 3.0),
    ],
)
example(
    continuity.worst_sets_per_state,
    indicator_rows=make_indicator_rows_by_set(
        "DEC", **dict.fromkeys("abcdefghij", 1), k=1.0000001, z=2
    ),
    set_municipalities=make_set_municipality_rows(
        *((s, 1, "AA") for s in "abcdefghijkz"), ("z", 2, "AA"), ("k", None, "BB")
    ),
    expected=[
        ("AA", 1, "z", "U", 2.0, 1, 2),
        *(
            ("AA", place, set_id, "U", 1.0, 1, 1)
            for place, set_id in enumerate("abcdefghi", 2)
        ),
        ("BB", 1, "k", "U", 1.0000001, 1, 0),
    ],
)
example(
    continuity.standing_within_utility,
    indicator_rows=make_indicator_rows_by_set("DEC", a=1, b=2, c=2, d=3)
    + make_indicator_rows_by_set("DEC", utility=None, e=9),
    expected=[
        ("a", 2025, 1, "U", 1.0, 4, 0.25),
        ("b", 2025, 1, "U", 2.0, 2, 0.75),
        ("c", 2025, 1, "U", 2.0, 2, 0.75),
        ("d", 2025, 1, "U", 3.0, 1, 1.0),
    ],
)
example(
    continuity.outage_burden_concentration,
    indicator_rows=make_indicator_rows_by_set("DEC", a=2, b=2.004, c=5.996, d=0)
    + make_indicator_rows_by_set("NumCon", a=1, b=1, c=1, d=1),
    expected=[("c", 1, 5.996, 0.5996), ("a", 2, 2.0, 0.7996), ("b", 3, 2.004, 1.0)],
)
example(
    anomalies.outlier_set_months,
    indicator_rows=[
        *make_monthly_indicator_rows("a", "DEC", [1, 3] * 4 + [1, -3, 7, 8]),
        *make_monthly_indicator_rows("short", "DEC", [1, 3] * 5 + [99]),
        *make_monthly_indicator_rows("flat", "FEC", [1] * 11 + [99]),
    ],
    expected=[("a", "DEC", 2025, 12, 8.0, 2.0, 1.0, 6 / 1.4826)],
)
example(
    anomalies.chronic_outage_streaks,
    indicator_rows=[
        *(
            row
            for set_id in "bcdefghij"
            for row in make_monthly_indicator_rows(set_id, "DEC", [1] * 20, 2024)
        ),
        *make_monthly_indicator_rows(
            "a", "DEC", [9, 9, 1, 9, 9, None, 9, 1, 1, 1, 2, 3, 4], 2024
        ),
    ],
    expected=[("a", month_start(2024, 11), month_start(2025, 1), 3, 9.0)],
)
example(
    audits.unmatched_join_keys,
    indicator_rows=make_indicator_rows_by_set("DEC", a=1, A=1) * 2,
    set_municipalities=make_set_municipality_rows(
        ("a", 1, "AA"), ("b", 2, "aa"), ("a", 2, None), (None, None, None)
    ),
    population_sheets=make_population_sheet((1, 5), (3, 5)),
    station_files=make_rainfall_file_rows(AA=[1]),
    expected=[
        ("set_without_link", "A", 2),
        ("link_without_set", "b", 1),
        ("code_without_population", make_municipality_code(2), 2),
        ("population_without_link", make_municipality_code(3), 1),
        ("state_without_weather", "aa", 1),
    ],
)
example(
    backfill.backfill_outage_years,
    indicator_rows=[
        *make_indicator_rows_by_set("DEC", a=2, lost=1),
        *make_indicator_rows_by_set("DEC", 1, 2020, a=4),
        *make_indicator_rows_by_set("DEC", 1, 2019, a=8),
    ],
    set_municipalities=make_set_municipality_rows(("a", 1, "AA"), ("a", 2, "BB")),
    station_files=make_rainfall_file_rows(AA=[10]),
    expected=[
        (2025, 1, "DEC", 3, 5.0, 2, 2, 10.0),
        (2020, 1, "DEC", 2, 8.0, 1, 2, None),
    ],
)
example(
    dashboard.dashboard_extract,
    indicator_rows=make_indicator_rows_by_set("DEC", a=2, b=6, lost=9),
    set_municipalities=make_set_municipality_rows(
        ("a", 1, "AA"), ("a", 2, "BB"), ("b", 2, "BB"), ("b", None, "BB")
    ),
    station_files=make_rainfall_file_rows(AA=[1]),
    expected=[
        ("state_month", "DEC", "AA", 1, 1, 1, 1, 2.0),
        ("state_month", "DEC", "BB", 1, 3, 2, 1, 4.0),
        ("state", "DEC", "AA", None, 1, 1, 1, 2.0),
        ("state", "DEC", "BB", None, 3, 2, 1, 4.0),
        ("month", "DEC", None, 1, 4, 2, 2, 4.0),
        ("all", "DEC", None, None, 4, 2, 2, 4.0),
    ],
)
example(
    report_history.set_label_history,
    indicator_rows=[
        make_indicator_row("a", "DEC", 2025, month, 1, name=name)
        for month, name in {1: "Itá", 3: " ITA", 4: "Ø", 5: "Sul", 6: "ita"}.items()
    ],
    expected=[
        ("a", 1, "ITA", "U", month_start(2025, 1), month_start(2025, 5), 2),
        ("a", 2, "SUL", "U", month_start(2025, 5), month_start(2025, 6), 1),
        ("a", 3, "ITA", "U", month_start(2025, 6), None, 1),
    ],
)
example(
    report_history.indicator_revision_log,
    indicator_rows=[
        make_indicator_row("a", "DEC", 2025, 1, value, month and f"2025-{month:02}-01")
        for month, value in [
            (2, "1"),
            (3, "1,0"),
            (4, "0"),
            (4, "2"),
            (5, "1"),
            (None, "7"),
        ]
    ],
    expected=[
        ("a", "DEC", 2025, 1, 1, month_start(2025, 4), month_start(2025, 3), 1.0, 2.0),
        ("a", "DEC", 2025, 1, 2, month_start(2025, 5), month_start(2025, 4), 2.0, 1.0),
    ],
)
example(
    report_history.missing_indicator_months,
    indicator_rows=make_monthly_indicator_rows(
        "a", "FEC", [*[None] * 10, 0, None, "x", 0, 1], 2024
    )
    + make_monthly_indicator_rows("a", "FECIP", [1, None, 1]),
    expected=[("a", "FEC", month_start(2024, 12), month_start(2025, 1), 2)],
)
example(
    service_areas.suggest_municipality_codes,
    set_municipalities=[
        ("a", town, name, "AA")
        for town, name in [
            (None, "víla 2"),
            ("7", "Vila"),
            ("8", "Vil"),
            ("9", "Ø"),
            (make_municipality_code(1), "X"),
        ]
    ],
    population_sheets=make_population_sheet((1, 5), (2, 5), (2, 6)),
    expected=[
        (None, "VILA 2", make_municipality_code(2), 0, 1),
        ("7", "VILA", make_municipality_code(1), 2, 2),
        ("8", "VIL", None, None, 0),
    ],
)
example(
    service_areas.service_area_groups,
    set_municipalities=make_set_municipality_rows(
        *(
            (s, town, "AA")
            for s, town in [
                ("9", 1),
                ("x", 1),
                ("x", 2),
                ("10", 2),
                (make_municipality_code(1), None),
                (None, 3),
            ]
        )
    ),
    expected=[
        ("9", "10", 3, 2),
        ("x", "10", 3, 2),
        ("10", "10", 3, 2),
        (make_municipality_code(1), make_municipality_code(1), 1, 0),
    ],
)
example(
    live_rain.nearest_stations,
    feed_stations=[
        live_station(name, longitude=east)
        for name, east in {
            "A": "179,5",
            "C": "-179,5",
            "B": "-179,5",
            "lost": "181",
        }.items()
    ],
    expected=[
        ("A", 1, "B", KM_PER_DEGREE),
        ("A", 2, "C", KM_PER_DEGREE),
        ("B", 1, "C", 0.0),
        ("B", 2, "A", KM_PER_DEGREE),
        ("C", 1, "B", 0.0),
        ("C", 2, "A", KM_PER_DEGREE),
    ],
)
example(
    live_rain.fill_rain_from_neighbours,
    feed_stations=[
        live_station("T"),
        live_station("A"),
        live_station("B", latitude=str(2 / KM_PER_DEGREE)),
    ],
    station_feed=[
        make_feed_message(number, *reading)
        for number, reading in enumerate(
            [("T", 0, "1"), ("T", 2, None), ("A", 1, "5"), ("B", 1, "10")]
        )
    ],
    expected=[
        ("T", timestamp_at_hour(1), 2, 6.0),
        ("T", timestamp_at_hour(2), 0, None),
    ],
)
example(
    weather.station_month_weather,
    station_files=make_file_rows(
        {
            "2025/a.csv": make_station_file(
                "AA", "", "A1", ["2025/1/1;;10;2", "2025/2/1;;;", "2024/1/1;;5;9"]
            ),
            "2025/b.csv": make_station_file(
                "AA", "", "A1", ["2025/1/1;;9,5;4", "2025/1/1;;-9999;"]
            ),
        }
    ),
    expected=[
        ("AA", "", "A1", 2025, 1, -9979.5, 4.0, 1),
        ("AA", "", "A1", 2025, 2, 0.0, None, 0),
    ],
)
APRIL_OFFSET_HOURS = 90 * 24
example(
    weather_quality.screened_state_weather,
    station_files=make_file_rows(
        {
            "2025/enough.csv": make_hourly_station_file(
                "A", range(APRIL_OFFSET_HOURS, APRIL_OFFSET_HOURS + 575)
            ),
            "2025/one short.csv": make_hourly_station_file(
                "B",
                [
                    *range(APRIL_OFFSET_HOURS, APRIL_OFFSET_HOURS + 575),
                    APRIL_OFFSET_HOURS,
                    0,
                ],
                rain="50",
            ),
        }
    ),
    feed_stations=[live_station("A")],
    station_feed=[
        make_feed_message(1, "A", APRIL_OFFSET_HOURS, "10", gust="-9999"),
        make_feed_message(2, "A", APRIL_OFFSET_HOURS + 600, "0"),
    ],
    expected=[("AA", 4, 2, 1, 584.0, 3.0, 1), ("AA", 1, 1, 0, None, None, 0)],
)
example(
    weather_quality.station_completeness,
    station_files=make_file_rows(
        {
            "2025/a.csv": make_hourly_station_file("A", [400, 400, *range(744, 1416)]),
            "2025/b.csv": make_hourly_station_file("A", [500], "-1"),
        }
    ),
    expected=[
        ("A", 1, 744, 2, 1, 1, 400),
        ("A", 2, 672, 672, 672, 0, 0),
        *(("A", month, 720, 0, 0, 0, 720) for month in (4, 6, 9, 11)),
        *(("A", month, 744, 0, 0, 0, 744) for month in (3, 5, 7, 8, 10, 12)),
    ],
)
EDGE_CASE_STATION_FILE = "\n".join(
    [
        "UF:;XX",
        " uf :; A:;B ",
        "ESTAÇÃO:;lost",
        "REGIAO:;NA",
        "CODIGO (WMO):;",
        "LATITUDE:;95,5",
        "",
        "x",
    ]
    + [";rajada; Data ;Precipitação;PRECIPITA;"]
).encode("latin-1")
example(
    stations.station_catalog,
    station_files=make_file_rows(
        {"2023/a.csv": EDGE_CASE_STATION_FILE, "2023/empty.csv": b""}
    ),
    expected=[("2023/a.csv", 2023, "NA", "A:;B", None, "", 95.5, None, None)],
)
example(
    stations.station_file_layouts,
    station_files=make_file_rows(
        {"2023/a.csv": EDGE_CASE_STATION_FILE, "2023/empty.csv": b""}
    ),
    expected=[("2023/a.csv", 4, 2, None, 3, 1, "Precipitação")],
)
WORKBOOK_ROWS = [
    *make_sheet_rows("b.xls", 0, "Geral", [POPULATION_HEADER, *PADDING_ROWS]),
    *make_sheet_rows(
        "b.xls",
        1,
        "municípios",
        [
            ["cod", "munic", "popula"],
            POPULATION_HEADER,
            ["", "1", "1", "", "7"],
            *PADDING_ROWS,
        ],
    ),
    *make_sheet_rows(
        "a.xlsx", 0, "M", [POPULATION_HEADER, *PADDING_ROWS[:499], ["ZZ", "99", "NA"]]
    ),
    *make_sheet_rows("c.ods", 0, "M", [["", "", "cod munic popula"], *PADDING_ROWS]),
]
example(
    population.workbook_header_candidates,
    population_sheets=WORKBOOK_ROWS,
    expected=[
        ("b.xls", 0, "Geral", 0, 2, 500, True, False),
        ("b.xls", 1, "municípios", 0, None, 0, False, False),
        ("b.xls", 1, "municípios", 1, 2, 501, True, True),
        ("a.xlsx", 0, "M", 0, 2, 499, False, False),
        ("c.ods", 0, "M", 0, 2, 500, True, True),
    ],
)
example(
    population.population_load_audit,
    population_sheets=WORKBOOK_ROWS,
    expected=[
        ("b.xls", True, "ok", "municípios", 1, 501, 1),
        ("a.xlsx", False, "no_header", None, None, None, None),
        ("c.ods", False, "missing_column", "M", 0, 500, None),
    ],
)
example(
    local_conditions.municipal_weather,
    station_files=make_file_rows(
        make_monthly_station_file("AA", "A", [10, -9999], latitude="0")
        | make_monthly_station_file("BB", "B", [2, 4], latitude="1")
        | make_monthly_station_file("AA", "D", [50], latitude="2")
        | make_monthly_station_file("AA", "C", [0], latitude="-2")
        | make_monthly_station_file("AA", "unplaced", [7, 7, 7], latitude="91")
    ),
    municipality_locations=[("1", "0", "-51,17"), ("2", None, "0")],
    expected=[
        ("1", 2025, 1, 4.0, 3.0, 1, 3, "A", 0.0, 2 * KM_PER_DEGREE),
        ("1", 2025, 2, 4.0, 3.0, 0, 1, "B", KM_PER_DEGREE, KM_PER_DEGREE),
    ],
)
example(
    local_conditions.compare_sets_with_peers,
    indicator_rows=make_indicator_rows_by_set("DEC", a=6, b=0, c=0, d=3, e=9)
    + make_indicator_rows_by_set("NumCon", a=1, b=1, c=9, d=9, e=0),
    set_municipalities=make_set_municipality_rows(
        *((set_id, 1, "AA") for set_id in "abcde")
    ),
    population_sheets=make_population_sheet((1, 100)),
    station_files=make_rainfall_file_rows(AA=[10]),
    municipality_locations=[(make_municipality_code(1), "0", "0")],
    expected=[
        ("a", 6.0, "b", 2.0, 0.0, None),
        ("b", 0.0, "a", 2.0, 3.0, 0.0),
        ("c", 0.0, "d", 2.0, 3.0, 0.0),
        ("d", 3.0, "c", 2.0, 0.0, None),
    ],
)
example(
    local_conditions.outage_hotspots,
    indicator_rows=make_indicator_rows_by_set("DEC", bad=5, good=0)
    + make_indicator_rows_by_set("FEC", bad=1),
    set_municipalities=make_set_municipality_rows(
        *((["bad", "good"][town > 2], town, "AA") for town in range(1, 7))
    ),
    municipality_locations=[
        (make_municipality_code(town), str(km / KM_PER_DEGREE), "0")
        for town, km in enumerate([50, 0, 100.01, 900, 990], 1)
    ],
    expected=[
        *(
            (
                "DEC",
                make_municipality_code(town),
                5.0,
                2,
                5.0,
                2.0,
                make_municipality_code(1),
            )
            for town in (1, 2)
        ),
        *(
            ("DEC", make_municipality_code(town), 0.0, 1, 0.0, -2 / math.sqrt(6), None)
            for town in (3, 4, 5)
        ),
        *(
            ("FEC", make_municipality_code(town), 1.0, 2, 1.0, None, None)
            for town in (1, 2)
        ),
    ],
)
example(
    variance.outage_variance_by_level,
    indicator_rows=[
        *make_monthly_indicator_rows("a", "DEC", [0, math.expm1(2), -1]),
        *make_indicator_rows_by_set("DEC", b=math.expm1(4), c=math.expm1(6)),
        *make_indicator_rows_by_set("FEC", a=3, c=3),
    ],
    set_municipalities=make_set_municipality_rows(
        ("a", 1, "AA"), ("a", 2, "AA"), ("b", 1, "AA"), ("c", 3, "BB")
    ),
    expected=[
        ("DEC", "state", 2, 12.0, 0.6),
        ("DEC", "utility", 2, 0.0, 0.0),
        ("DEC", "set", 3, 6.0, 0.3),
        ("DEC", "month", 4, 2.0, 0.1),
        *(
            ("FEC", level, 2, 0.0, None)
            for level in ("state", "utility", "set", "month")
        ),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run(job):
        return collect_rows(
            job(spark, write_tables(root / job.__name__, **EXAMPLES[job][0]))
        )

    yield from run_jobs_concurrently(request, run)


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_gives_the_rows_worked_out_by_hand(results, job):
    assert_rows_equal(results[job].result(), EXAMPLES[job][1])
