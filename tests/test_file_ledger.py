"""Check that the ledger lists every raw or landed file. The invalid files are synthetic."""

import pytest

from gridgauge.plans.file_ledger import source_file_ledger
from gridgauge.sources.indicators import HEADERS
from tests.support.building import (
    POPULATION_HEADER,
    make_csv_file,
    make_file_rows,
    make_station_file,
    make_municipality_rows,
    write_files,
    write_tables,
    make_xlsx_file,
)
from tests.support.comparing import assert_rows_equal

STATION_FILE = make_station_file(
    "AA", "A", "A1", ["2025/1/1;;1;1", " ", "junk", "junk"]
)
HEADER = list(HEADERS.values())
FILES = {
    "station_files": {
        "2023/a+b 100%.csv": (STATION_FILE, "usable", None, 3),
        "2025/large.csv": (
            STATION_FILE + b"2025/01/01;0000 UTC;1;1\n" * 50_000,
            "usable",
            None,
            50_003,
        ),
        "2025/no lines.CSV": (
            make_station_file("AA", "A", "A1", []),
            "usable",
            None,
            0,
        ),
        "2025/empty.csv": (b"", "skipped", "empty", None),
        "2025/old/a.csv": (STATION_FILE, "ignored", None, None),
        "2025/notes.txt": (b"", "ignored", None, None),
    },
    "indicator_files": {
        "undated.csv": (
            make_csv_file([HEADER[:-1], ["two\nlines"], [], ["x"]]),
            "usable",
            None,
            2,
        ),
        "no value.csv": (
            make_csv_file([HEADER[:-2], ["x"]]),
            "skipped",
            "missing_column",
            None,
        ),
        "blank.csv": (b"\r\n", "skipped", "empty", None),
    },
    "regional_workbooks": {
        "good.xlsx": (
            make_xlsx_file({"M": [POPULATION_HEADER, *make_municipality_rows(5)]}),
            "usable",
            None,
            5,
        ),
        "short.xlsx": (
            make_xlsx_file({"M": [POPULATION_HEADER, *make_municipality_rows(4)]}),
            "skipped",
            "no_header",
            None,
        ),
        "bare.xlsx": (make_xlsx_file({"M": []}), "skipped", "no_header", None),
        "title.xlsx": (
            make_xlsx_file({"M": [["cod munic popula"], *make_municipality_rows(5)]}),
            "skipped",
            "missing_column",
            None,
        ),
        "old.xls": (b"stub", "skipped", "unreadable", None),
    },
}


@pytest.mark.parametrize("landed", [False, True])
def test_ledger_records_status_of_every_file(spark, tmp_path, job_log, landed):
    for source, files in FILES.items():
        contents = {path: content for path, (content, *_) in files.items()}
        if landed:
            write_tables(tmp_path, **{source: make_file_rows(contents)})
        else:
            write_files(tmp_path / source, contents)
    output_dir = write_files(
        tmp_path / "out", {"source_files/part-0.parquet": b"an earlier ledger"}
    )
    assert_rows_equal(
        source_file_ledger(spark, str(tmp_path), output_dir),
        [
            (source, path, len(content), *expected_fields)
            for source, files in FILES.items()
            for path, (content, *expected_fields) in files.items()
        ],
    )
    assert (
        "station_files: 6 files found, 3 usable, 1 skipped, 2 ignored" in job_log.text
    )
