"""End-to-end tests of the outage table job, using raw files small enough to verify by hand."""

import csv
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridgauge import cli
from gridgauge.errors import OutputError, SourceError
from gridgauge.operators.joins import Lookup
from gridgauge.plans import audits, dashboard_csv, states, weather
from gridgauge.plans.outage_table import (
    SourcePaths,
    build,
    build_outage_table,
    export_dashboard_csv,
)
from gridgauge.sources import crosswalk, indicators
from gridgauge.streaming.outage_rows import stream_outage_table
from tests.support.building import (
    POPULATION_HEADER,
    make_csv_file,
    make_indicator_row,
    make_station_file,
    make_municipality_rows,
    write_files,
    write_parquet,
    write_tables,
    make_xlsx_file,
)
from tests.support.comparing import (
    assert_matches_definition,
    assert_rows_equal,
    evaluate_definition,
    collect_rows,
)

WEATHER_VALUES = (10.0, 7.5, 2, 2)
NULL_VALUES = (None,) * 5
EXPECTED_OUTAGE_ROWS = [
    (
        "10",
        "N",
        "U",
        "4300001",
        "Alfa",
        "RS",
        2025,
        1,
        "DEC",
        2.0,
        4000.0,
        *WEATHER_VALUES,
    ),
    (
        "10",
        "N",
        "U",
        "4300002",
        "Beta",
        "RS",
        2025,
        1,
        "DEC",
        2.0,
        120000.0,
        *WEATHER_VALUES,
    ),
    (
        "10",
        "N",
        "U",
        "4300001",
        "Alfa",
        "RS",
        2025,
        1,
        "NumCon",
        1000.0,
        4000.0,
        *WEATHER_VALUES,
    ),
    (
        "10",
        "N",
        "U",
        "4300002",
        "Beta",
        "RS",
        2025,
        1,
        "NumCon",
        1000.0,
        120000.0,
        *WEATHER_VALUES,
    ),
    (
        "20",
        "N",
        "U",
        "4300002",
        "Beta",
        "RS",
        2025,
        1,
        "DEC",
        8.0,
        120000.0,
        *WEATHER_VALUES,
    ),
    (
        "20",
        "N",
        "U",
        "4300002",
        "Beta",
        "RS",
        2025,
        1,
        "NumCon",
        3000.0,
        120000.0,
        *WEATHER_VALUES,
    ),
    ("30", "N", "U", "4200003", None, "SC", 2025, 2, "FEC", 0.5, *NULL_VALUES),
    ("99", "N", "U", None, None, None, 2025, 1, "DEC", 1.0, *NULL_VALUES),
]


@pytest.fixture
def raw_dir(tmp_path):
    indicator_rows = [
        indicators.HEADERS.values(),
        make_indicator_row(" 10 ", "DEC", 2025, 1, "2,00"),
        make_indicator_row("10", "NumCon", 2025, 1, "1.000"),
        make_indicator_row("20", "DEC", 2025, 1, "8,00"),
        make_indicator_row("20", "NumCon", 2025, 1, "3.000"),
        make_indicator_row("30", "FEC", 2025, 2, ",50"),
        make_indicator_row("99", "DEC", 2025, 1, "1,00"),
        make_indicator_row("10", "DEC", 2024, 1, "9,00"),
        make_indicator_row("10", "FECIP", 2025, 1, "9,00"),
        make_indicator_row("10", "DEC", 2025, 13, "9,00"),
        make_indicator_row("10", "FEC", 2025, 1, "x"),
    ]
    crosswalk_rows = [
        crosswalk.HEADERS.values(),
        ("10", "4300001", "Alfa", "RS"),
        ("10", "4300002", "Beta", "RS"),
        ("20", "4300002", "Beta", "RS"),
        ("30", "4200003", "Gama", "SC"),
    ]
    population_rows = [
        POPULATION_HEADER,
        ["RS", "43", "1", "Alfa", "4.000"],
        ["RS", "43", "00002", "Beta", "120000"],
        ["SC", "42", "3", "Gama", "7.500(1)"],
        *make_municipality_rows(500),
    ]
    station_lines = [
        "2024/12/31;2300 UTC;50;30;",
        "2025/01/01;0000 UTC;10;5,0;",
        "2025/01/01;0100 UTC;9,5;7,5;",
        "2025/01/01;0200 UTC;;;",
    ]
    files = {
        "indicator_rows.csv": make_csv_file(indicator_rows),
        "set_municipalities.csv": make_csv_file(crosswalk_rows, "latin-1"),
        "population_sheets/estimate.xlsx": make_xlsx_file(
            {"Municípios": population_rows}
        ),
        "station_files/2025/1.CSV": make_station_file(
            "RS", "ALFA", "A001", station_lines
        ),
        "station_files/2025/2.csv": make_station_file(
            "RS", "ALFA", "A002", ["2025/01/01;;10,5;6"]
        ),
        "station_files/2025/3.csv": make_station_file(
            "RS", "BETA", "A003", ["2025/01/01;;;"]
        ),
        "station_files/2025/4.csv": b"",
    }
    return write_files(tmp_path / "data", files)


def read_exported_records(export_dir: Path) -> list[list[str]]:
    """Check each exported file's header and return the records parsed by Python's CSV reader."""
    header = (
        "IdeConjUndConsumidoras;DscConjUndConsumidoras;SigAgente;CodMunicipio;NomeMunicipioIBGE;"
        "SigUF;Ano;Mes;SigIndicador;ValorIndicador;PopulacaoEstimada;PrecipitacaoMediaMM;"
        "RajadaMaximaMS;HorasComChuvaForte;NumEstacoes\n"
    )
    records = []
    for path in export_dir.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            assert next(csv_file) == header
            records += csv.reader(csv_file, delimiter=";")
    return records


def test_builds_and_exports_table_and_logs_summary(spark, raw_dir, tmp_path, job_log):
    output_dir = tmp_path / "new" / "export"
    assert_rows_equal(
        build_outage_table(spark, raw_dir, str(output_dir)), EXPECTED_OUTAGE_ROWS
    )
    records = [";".join(record) for record in read_exported_records(output_dir)]
    assert len(records) == 8
    assert (
        "20;N;U;4300002;Beta;RS;2025;1;NumCon;3000,0;120000,0;10,0;7,5;2;2" in records
    )
    assert "30;N;U;4200003;;SC;2025;2;FEC;0,5;;;;;" in records
    for message in (
        "10 rows read, 6 kept",
        "2025/4.csv: empty",
        "1 rows without municipality",
        "2 rows without population",
        "2 rows without weather",
        "Wrote 8 rows, 3 indicators and 2 states",
    ):
        assert message in job_log.text


@pytest.mark.parametrize(
    "job, expected",
    [
        (stream_outage_table, EXPECTED_OUTAGE_ROWS),
        (indicators.indicator_filter_audit, [(10, 1, 1, 1, 1, 6)]),
        (crosswalk.crosswalk_fanout_profile, [(3, 1, 0, 2)]),
        (weather.load_state_weather, [("RS", 2025, 1, *WEATHER_VALUES)]),
        (audits.join_miss_audit, [(8, 1, 2, 2)]),
        (audits.output_summary, [(8, 3, 2)]),
        (states.rank_states_by_duration, [("RS", 1, 5.0, 2, 4.0)]),
        (states.consumer_weighted_state_means, [("RS", "DEC", 2, 4000.0, 6.5)]),
    ],
)
def test_jobs_on_raw_files(spark, raw_dir, job, expected):
    assert_rows_equal(job(spark, raw_dir), expected)


@pytest.mark.parametrize("job", [build_outage_table, stream_outage_table])
@pytest.mark.usefixtures("like_a_cluster")
def test_output_is_unchanged_when_lookups_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, job
):
    create_lookup = Lookup.of

    def create_oversized_lookup(*args, **metrics):
        return replace(create_lookup(*args, **metrics), size_bytes=10**12)

    monkeypatch.setattr(Lookup, "of", create_oversized_lookup)
    assert_matches_definition(job(spark, awkward_dir), "outage_table", awkward_dir)


def test_export_preserves_special_characters_and_extreme_values(
    spark, raw_dir, tmp_path
):
    names = ["a\r\nb", "a\rb", " 0.10 ", "#c", '"', 'a\\"b;', "ação", "x" * 5000]
    values = ["1e23", "-1,5e-7", "12345678,9", "0", "1e7", ",001", "1e-320", "1e300"]
    rows = [
        make_indicator_row(name, "DEC", 2025, 1, value, name=name)
        for name, value in zip(names, values)
    ]
    write_tables(
        Path(raw_dir),
        indicator_rows=[*rows, make_indicator_row("x", "DEC", 2025, 1, "1", name=" ")],
    )
    exported_df = export_dashboard_csv(spark, raw_dir, str(tmp_path / "export"))

    expected = {
        n.strip(): float(value.replace(",", ".")) for n, value in zip(names, values)
    }
    assert dict(exported_df.select("set_name", "value").collect()) == expected | {
        None: 1.0
    }
    csv_values = {
        record[1]: record[9] for record in read_exported_records(tmp_path / "export")
    }
    assert csv_values.keys() == expected.keys() | {""}
    assert csv_values["a\r\nb"] == "1" + "0" * 23 + ",0"


def test_export_respects_rows_per_file_limit(spark, raw_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(dashboard_csv, "ROWS_PER_FILE", 4)
    names = [f"first line\nline {number}" for number in range(50)]
    rows = [make_indicator_row("x", "DEC", 2025, 1, "1", name=name) for name in names]
    write_tables(Path(raw_dir), indicator_rows=rows)
    exported_df = export_dashboard_csv(spark, raw_dir, str(tmp_path / "export"))

    assert_rows_equal(exported_df.select("set_name"), [(name,) for name in names])
    assert len(read_exported_records(tmp_path / "export")) == 50
    files = (tmp_path / "export").glob("*.csv")
    assert max(path.read_text("utf-8").count("first line") for path in files) == 4


def test_all_skipped_files_are_recorded_and_logged(spark, raw_dir, tmp_path, job_log):
    # These files are intentionally truncated.
    names = [f"2025/bad {number}.csv" for number in range(11)]
    write_files(Path(raw_dir, "station_files"), dict.fromkeys(names, b"REGIAO"))
    build_outage_table(spark, raw_dir, str(tmp_path / "export"))
    skipped_df = spark.read.parquet(str(tmp_path / "export-skipped-files"))
    assert_rows_equal(
        skipped_df, [("2025/4.csv", "empty"), *((name, "too_short") for name in names)]
    )
    assert all(name in job_log.text for name in names)


def test_rerun_overwrites_existing_output(spark, raw_dir, tmp_path):
    output_dir = write_files(
        tmp_path / "export", {"part-9.csv": b"stale", "_temporary/0": b""}
    )
    build(
        spark,
        SourcePaths.in_folder(spark, raw_dir),
        output_dir,
        2025,
        ["FECIP"],
        heavy_rain_mm=9,
    )
    records = read_exported_records(Path(output_dir))
    assert [(record[8], record[13]) for record in records] == [("FECIP", "3")] * 2


def test_invalid_source_preserves_existing_output(spark, raw_dir, tmp_path):
    output_dir = write_files(tmp_path / "export", {"part-0.csv": b"earlier"})
    sources = SourcePaths.in_folder(spark, raw_dir)
    write_parquet(tmp_path / "wrong.parquet", "feed_stations", [])
    for overrides, message in [
        ({"station_files": f"{raw_dir}/nowhere"}, "nowhere does not exist"),
        ({"indicator_rows": f"{tmp_path}/wrong.parquet"}, "lacks the columns"),
        ({"population_sheets": f"{raw_dir}/station_files/2025"}, "xlsx"),
    ]:
        with pytest.raises(SourceError, match=message):
            build(spark, replace(sources, **overrides), output_dir)
    assert Path(output_dir, "part-0.csv").exists()


def test_export_cannot_overwrite_source(spark, raw_dir):
    with pytest.raises(OutputError, match="not replaced"):
        build_outage_table(spark, raw_dir, raw_dir)
    assert Path(raw_dir, "indicator_rows.csv").exists()


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_build_exports_table(command_line, raw_dir, tmp_path):
    exit_code = command_line(
        "build",
        f"--indicators={raw_dir}/indicator_rows.csv",
        f"--crosswalk={raw_dir}/set_municipalities.csv",
        f"--population={raw_dir}/population_sheets",
        f"--stations={raw_dir}/station_files/2025",
        f"--output-dir={tmp_path}/export",
    )
    assert exit_code == 0
    assert len(read_exported_records(tmp_path / "export")) == 8


def test_raw_and_landed_sample_data_produce_same_table(
    spark, command_line, sample_dir, tmp_path
):
    def read_rows(table_name: str) -> list[tuple]:
        return collect_rows(pq.read_table(f"{sample_dir}/{table_name}.parquet"))

    national_path = evaluate_definition("preferred_workbook", sample_dir)["file_path"][
        0
    ].as_py()
    sheets = {}
    for path, _, sheet_name, _, cells in sorted(read_rows("population_sheets")):
        if path == national_path:
            sheets.setdefault(sheet_name, []).append([cell or "" for cell in cells])
    # Use a placeholder: crosswalk names are unused, and some cannot be encoded as Latin-1.
    crosswalk_rows = [
        (set_id, code, "é", state)
        for set_id, code, _, state in read_rows("set_municipalities")
    ]
    files = {
        "indicator_rows.csv": make_csv_file(
            [indicators.HEADERS.values(), *read_rows("indicator_rows")]
        ),
        "set_municipalities.csv": make_csv_file(
            [crosswalk.HEADERS.values(), *crosswalk_rows], "latin-1"
        ),
        "population_sheets/national.xlsx": make_xlsx_file(sheets),
        **{
            f"station_files/{path}": content
            for path, _, content in read_rows("station_files")
        },
    }
    source_dir = write_files(tmp_path / "raw", files)
    landed_dir = str(tmp_path / "landed")
    assert command_line("land", source_dir, landed_dir) == 0
    for data_dir in (source_dir, landed_dir):
        assert_matches_definition(
            build_outage_table(spark, data_dir), "outage_table", sample_dir
        )


def test_cli_runs_and_lists_jobs(spark, command_line, raw_dir, tmp_path, capsys):
    output_dir = tmp_path / "audit"
    exit_code = command_line(
        "run", "indicator_filter_audit", raw_dir, "--year=2024", "--save", output_dir
    )
    assert exit_code == 0
    assert_rows_equal(spark.read.parquet(str(output_dir)), [(10, 9, 0, 0, 0, 1)])
    assert command_line("run", "load_crosswalk", raw_dir, "--year=2024") == 1
    assert command_line("run", "clean_feed_readings", raw_dir) == 1
    assert command_line("list") == 0
    assert "rank_states_by_duration" in capsys.readouterr().out


def test_cli_applies_and_validates_parameter_overrides(
    spark, command_line, raw_dir, tmp_path
):
    run_args = ("run", "load_state_weather", raw_dir)
    output_dir = tmp_path / "weather"
    assert (
        command_line(*run_args, "--set", "heavy_rain_mm", "9", "--save", output_dir)
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(output_dir)).select("heavy_rain_hours"), [(3,)]
    )
    assert command_line(*run_args, "--set", "heavy_rain_mm", "much") == 1
    assert command_line(*run_args, "--set", "colour", "1") == 1
