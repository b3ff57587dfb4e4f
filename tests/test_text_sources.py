"""Tests for reading raw indicator, crosswalk, delivery and weather station files."""

from datetime import date, datetime

import pytest

from gridgauge.errors import SourceError
from gridgauge.plans.current_values import current_indicator_values
from gridgauge.plans.weather import load_state_weather, weather_coverage
from gridgauge.sources import crosswalk, indicators
from gridgauge.sources.deliveries import ingest_indicator_files
from gridgauge.sources.stations import load_station_readings, rejected_station_files
from tests.support.building import (
    make_csv_file,
    make_indicator_row,
    make_station_file,
    write_files,
)
from tests.support.comparing import assert_rows_equal, read_skipped_files

HEADER = list(indicators.HEADERS.values())


def test_indicator_columns_are_matched_by_trimmed_name(spark, tmp_path, job_log):
    rows = [
        [f" {name} " for name in HEADER],
        make_indicator_row(
            "007", "DEC", 2024, "01", "1.234,5", name='Sul; "Ação"', utility="NA"
        ),
        make_indicator_row("007", "FECIP", 2024, 2, "1"),
        make_indicator_row("007", "DEC", 2025, 1, "1"),
    ]
    content = make_csv_file(
        [[*row[::-1], "extra.column", ""] for row in rows], "utf-8-sig"
    )
    input_dir = write_files(tmp_path, {"indicator_rows.csv": content})
    assert_rows_equal(
        indicators.load_indicators(
            spark, input_dir, year=2024, indicators=["DEC", "FECIP"]
        ),
        [
            ("007", 'Sul; "Ação"', None, "DEC", 2024, 1, 1234.5),
            ("007", "N", "U", "FECIP", 2024, 2, 1.0),
        ],
    )
    assert "3 rows read, 2 kept" in job_log.text


def test_indicator_reader_preserves_quoted_newlines(spark, tmp_path):
    row = make_indicator_row("1", "DEC", 2025, 1, "2", name="two\nlines")
    input_dir = write_files(
        tmp_path, {"indicator_rows.csv": make_csv_file([HEADER, row])}
    )
    assert_rows_equal(indicators.indicator_rows(spark, input_dir), [row])


def test_error_names_missing_column(spark, tmp_path):
    header = [name for name in HEADER if name not in ("AnoIndice", "NumCNPJ")]
    input_dir = write_files(tmp_path, {"indicator_rows.csv": make_csv_file([header])})
    with pytest.raises(SourceError, match=r"lacks the columns \['AnoIndice'\]"):
        indicators.load_indicators(spark, input_dir)


def test_publication_date_is_required_only_by_jobs_that_use_it(spark, tmp_path):
    rows = [
        [*row[:3], *row[4:8]]
        for row in (HEADER, make_indicator_row("1", "DEC", 2025, 1, "2"))
    ]
    input_dir = write_files(tmp_path, {"indicator_rows.csv": make_csv_file(rows)})
    assert_rows_equal(
        indicators.load_indicators(spark, input_dir),
        [("1", "N", "U", "DEC", 2025, 1, 2.0)],
    )
    with pytest.raises(SourceError, match="DatGeracaoConjuntoDados"):
        current_indicator_values(spark, input_dir)


def test_error_names_missing_source(spark, tmp_path):
    with pytest.raises(SourceError, match="has no set_municipalities"):
        crosswalk.load_crosswalk(spark, str(tmp_path))


def test_crosswalk_is_decoded_as_latin_1(spark, tmp_path, job_log):
    rows = [
        ["Ano", *crosswalk.HEADERS.values()],
        ["1", " 01", "0700001", "São João\xa0", "AA"],
        ["1", "01", "6100040.0", "NULL", "aa"],
        ["", "", "", "", ""],
    ]
    input_dir = write_files(
        tmp_path, {"set_municipalities.csv": make_csv_file(rows, "latin-1")}
    )
    assert_rows_equal(
        crosswalk.load_crosswalk(spark, input_dir),
        [
            ("01", "0700001", "São João", "AA"),
            ("01", "6100040.0", None, "aa"),
            (None,) * 4,
        ],
    )
    assert "1 sets, 1 of them in several" in job_log.text


def test_delivery_columns_are_resolved_per_file(spark, tmp_path, job_log):
    names = [
        "a;b",
        '"',
        '""',
        'say "x"',
        "two\r\n\r\nlines",
        "NA",
        "x" * 100_000 + '"' * 20_000,
    ]
    rows = [
        make_indicator_row(str(i), "DEC", 2026, 3, "1,5", name=name)
        for i, name in enumerate(names)
    ]
    # The last three files are synthetic examples of invalid input.
    files = {
        "quoted.csv": make_csv_file([HEADER, *rows], "utf-8-sig"),
        "turned #1.CSV": b"\n"
        + make_csv_file([HEADER[::-1], rows[0][::-1], [], ["x"]]).rstrip(),
        "header only.csv": make_csv_file([HEADER]),
        "notes.txt": b"not a delivery",
        "empty.csv": b"",
        "no value.csv": make_csv_file([HEADER, rows[0]]).replace(b"Vlr", b"vlr"),
        "latin.csv": make_csv_file([HEADER, ["é"]], "latin-1"),
    }
    write_files(tmp_path / "indicator_files", files)
    common_values = ("U", "DEC", 2026, 3, 1.5, date(2026, 1, 25))
    assert_rows_equal(
        ingest_indicator_files(spark, str(tmp_path)),
        [
            *(
                (
                    "quoted.csv",
                    row[0],
                    None if row[1] == "NA" else row[1],
                    *common_values,
                )
                for row in rows
            ),
            ("turned #1.CSV", "0", "a;b", *common_values),
            ("turned #1.CSV", *[None] * 8),
        ],
    )
    assert_rows_equal(
        read_skipped_files(spark, job_log),
        [
            ("empty.csv", "empty"),
            ("no value.csv", "no_column_VlrIndiceEnviado"),
            ("latin.csv", "not_utf8"),
        ],
    )


@pytest.fixture
def archive_dir(tmp_path):
    valid_csv = make_station_file(
        "AA", "POÇO", "A1", ["2025/01/01;0300 UTC;10;5,5;", "", "x;;,2"]
    )
    reordered_csv = make_station_file(
        "AA", "B", "B1", ["7;2025/1/2;4"], "RAJADA;Data;precipitação", "\r"
    )
    files = {
        "2025/a b+c (1).CSV": valid_csv,
        "2025/turned.csv": reordered_csv,
        "2025/100% empty.csv": b"",
        "2025/cut.csv": valid_csv[:60],
        "2025/old/nested.csv": valid_csv,
        "2025/ending.Csv": valid_csv,
        "2024/no gust.csv": valid_csv.replace(b"RAJADA", b""),
        "2023/last.csv": valid_csv.replace(b"2025", b"2023"),
    }
    write_files(tmp_path / "station_files", files)
    return str(tmp_path)


def test_raw_station_directory_is_read_non_recursively(spark, archive_dir, job_log):
    first_station = ("2025/a b+c (1).CSV", "AA", "POÇO", "A1")
    assert_rows_equal(
        load_station_readings(spark, archive_dir),
        [
            (*first_station, 2025, 1, datetime(2025, 1, 1, 3), 10.0, 5.5),
            (*first_station, None, None, None, 0.2, None),
            ("2025/turned.csv", "AA", "B", "B1", 2025, 1, None, 4.0, 7.0),
        ],
    )
    expected_skipped = [("2025/100% empty.csv", "empty"), ("2025/cut.csv", "too_short")]
    assert_rows_equal(read_skipped_files(spark, job_log), expected_skipped)


def test_zero_byte_raw_files_are_counted_and_rejected(spark, archive_dir):
    assert_rows_equal(weather_coverage(spark, archive_dir), [(4, 2, 1, 1)])
    assert_rows_equal(
        rejected_station_files(spark, archive_dir),
        [
            ("2025/100% empty.csv", "empty"),
            ("2025/cut.csv", "too_short"),
            ("2024/no gust.csv", "no_gust_column"),
        ],
    )


def test_year_and_heavy_rain_threshold_are_configurable(spark, archive_dir, job_log):
    weather_df = load_state_weather(spark, archive_dir, year=2023, heavy_rain_mm=10.5)
    assert_rows_equal(weather_df, [("AA", 2023, 1, 10.0, 5.5, 0, 1)])
    assert "1 files, 1 states, 1 state-months" in job_log.text


@pytest.mark.parametrize("job", [load_station_readings, load_state_weather])
@pytest.mark.parametrize(
    "year, message", [(2024, "No readable station"), (2022, "was found")]
)
def test_year_without_readable_files_raises(spark, archive_dir, job, year, message):
    with pytest.raises(SourceError, match=message):
        job(spark, archive_dir, year)
