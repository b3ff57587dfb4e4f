"""Tests for decoding Excel workbooks and locating the population table."""

import re
import struct

import pytest

from gridgauge.errors import SourceError
from gridgauge.plans.source_quality import regional_population_differences
from gridgauge.sources import xls
from gridgauge.sources.population import load_population, load_regional_population
from gridgauge.sources.workbooks import decode_workbook_cells
from tests.support.building import (
    POPULATION_HEADER,
    make_file_rows,
    make_sheet_rows,
    make_municipality_rows,
    write_files,
    write_tables,
    make_xlsx_file,
)
from tests.support.comparing import assert_rows_equal, read_skipped_files

HEADER = ["Códigos", "Municípios", "População"]


def test_decodes_all_xlsx_cell_types(spark, tmp_path, job_log):
    shared_strings_xml = (
        '<si><t xml:space="preserve"> a &amp; b </t></si>'
        "<si><r><t>Muni</t></r><r><rPr><b/></rPr><t>cípio</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t>x_x000D__x005F_x0041__xD83D__xDE00_</t></si><si><t/></si>"
    )
    sheet_xml = (
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AA3" t="s"><v>2</v></c>'
        '</row><row><c t="s"><v>3</v></c><c s="1"/><c><v>1.50E3</v></c><c><f>1+1</f><v>2</v></c>'
        '<c t="str"><f>A1</f><v>N/A</v></c></row>'
    )
    workbook = make_xlsx_file(
        {"Vazia": [], "Dados": sheet_xml, "Fim": [["", "z"]]}, shared_strings_xml
    )
    # All but the first file are synthetic examples of corrupt or misnamed input.
    files = {
        "a.xlsx": workbook,
        "cut.xlsx": workbook[:-40],
        "old.xls": b"x",
        "b.XLSX": workbook,
    }
    input_dir = write_tables(tmp_path, regional_workbooks=make_file_rows(files))
    assert_rows_equal(
        decode_workbook_cells(spark, input_dir),
        [
            ("a.xlsx", 1, "Dados", 2, 1, " a & b "),
            ("a.xlsx", 1, "Dados", 2, 2, "Município"),
            ("a.xlsx", 1, "Dados", 2, 26, "x\r_x0041_\U0001f600"),
            ("a.xlsx", 1, "Dados", 3, 2, "1.50E3"),
            ("a.xlsx", 1, "Dados", 3, 3, "2"),
            ("a.xlsx", 1, "Dados", 3, 4, "N/A"),
            ("a.xlsx", 2, "Fim", 0, 1, "z"),
        ],
    )
    assert_rows_equal(
        read_skipped_files(spark, job_log),
        [
            ("cut.xlsx", "damaged"),
            ("old.xls", "legacy_format"),
            ("b.XLSX", "other_format"),
        ],
    )


def make_legacy_workbook() -> bytes:
    """Build a small binary .xls workbook with its stream's mini sectors in reverse order."""

    def pack_record(record_type: int, fmt: str = "", *fields) -> bytes:
        return struct.pack(
            f"<HH{fmt}", record_type, struct.calcsize(f"<{fmt}"), *fields
        )

    def pack_sector_table(*sector_ids: int, count: int = 128) -> bytes:
        return struct.pack(f"<{count}i", *sector_ids, *[-1] * (count - len(sector_ids)))

    def pack_directory_entry(name: str, start_sector: int, size: int) -> bytes:
        return struct.pack("<116sIQ", name.encode("utf-16-le"), start_sector, size)

    # The second shared string has a formatting run and switches from 8-bit to 16-bit characters.
    shared_strings = pack_record(
        xls.SST, "IIHB3sHBH2s", 2, 2, 3, 0, b"S\xe3o", 3, 8, 1, b"ab"
    )
    shared_strings += pack_record(xls.CONTINUE, "B2s4x", 1, "€".encode("utf-16-le"))
    workbook_globals = (
        pack_record(xls.BOUND_SHEET, "I2xBB5s", 100, 5, 0, b"Dados")
        + shared_strings
        + pack_record(xls.EOF)
    )
    sheet_records = [
        pack_record(xls.LABEL_SST, "HH2xI", 0, 0, 0),
        pack_record(xls.LABEL_SST, "HH2xI", 0, 1, 1),
        pack_record(xls.LABEL, "HH2xHB2s", 0, 2, 2, 0, b"UF"),
        pack_record(xls.NUMBER, "HH2xd", 1, 0, 7500.0),
        pack_record(xls.RK, "HH2xi", 1, 1, 1234 << 2 | 3),
        pack_record(xls.MUL_RK, "HH2xi2xiH", 2, 3, -5 << 2 | 2, 0x3FF80000, 4),
        pack_record(xls.FORMULA, "HH2xd8x", 3, 0, 2.0),
        pack_record(xls.FORMULA, "HH2x6xH8x", 3, 1, 0xFFFF),
        pack_record(xls.STRING, "HB2s", 2, 0, b"ok"),
        pack_record(xls.EOF),
    ]
    stream = (workbook_globals.ljust(100, b"\0") + b"".join(sheet_records)).ljust(
        320, b"\0"
    )
    reversed_mini_sectors = b"".join(
        stream[offset : offset + 64] for offset in range(256, -1, -64)
    )
    header = struct.pack("<8s22xH16xI4xII4xi4x", xls.SIGNATURE, 9, 1, 4096, 2, -2)
    sectors = [
        header + pack_sector_table(0, count=109),
        pack_sector_table(-3, -2, -2, -2),
        pack_directory_entry("Root Entry", 3, 320)
        + pack_directory_entry("Workbook", 4, 320),
        pack_sector_table(-2, 0, 1, 2, 3),
        reversed_mini_sectors,
    ]
    return b"".join(sector.ljust(512, b"\0") for sector in sectors)


def test_decodes_all_xls_cell_types():
    expected_cells = [
        (0, 0, "São"),
        (0, 1, "ab€"),
        (0, 2, "UF"),
        (1, 0, "7500"),
        (1, 1, "12.34"),
    ]
    expected_cells += [(2, 3, "-5"), (2, 4, "1.5"), (3, 0, "2"), (3, 1, "ok")]
    assert xls.read_sheets(make_legacy_workbook()) == [("Dados", expected_cells)]


def test_xls_with_cyclic_sector_chain_raises():
    # Simulate corruption by pointing the directory sector's FAT entry at itself.
    content = bytearray(make_legacy_workbook())
    content[516:520] = struct.pack("<I", 1)
    with pytest.raises(ValueError, match="loops"):
        xls.read_sheets(bytes(content))


def test_header_is_detected_per_regional_workbook(spark, tmp_path, job_log):
    alternate_layout_rows = [
        ["Nome", "População residente", " Cód. UF ", "Código do município"],
        ["Itá ", "7.500", "7", "n. 12"],
        ["X", "9(1)", "7", "1"],
    ]
    files = {
        "a.xlsx": make_xlsx_file(
            {
                "Capa": [["x"]],
                "Lista": [HEADER, [], POPULATION_HEADER, *make_municipality_rows(2)],
            }
        ),
        "b.xlsx": make_xlsx_file({"M": alternate_layout_rows}),
        "short.xlsx": make_xlsx_file(
            {"M": [POPULATION_HEADER, *make_municipality_rows(1)]}
        ),
        "title.xlsx": make_xlsx_file(
            {"M": [[" ".join(HEADER)], POPULATION_HEADER, *make_municipality_rows(2)]}
        ),
        "zero.xlsx": b"",
    }
    write_files(tmp_path / "regional_workbooks", files)
    assert_rows_equal(
        load_regional_population(spark, str(tmp_path), min_rows=2),
        [
            ("a.xlsx", "Lista", 3, "9900000", "Vila 0", 1000.0),
            ("a.xlsx", "Lista", 4, "9900001", "Vila 1", 1000.0),
            ("b.xlsx", "M", 1, "0700012", "Itá", 7500.0),
        ],
    )
    assert_rows_equal(
        read_skipped_files(spark, job_log),
        [
            ("short.xlsx", "no_header"),
            ("title.xlsx", "missing_column"),
            ("zero.xlsx", "damaged"),
        ],
    )


def test_compares_regional_and_national_populations(spark, tmp_path):
    mismatched_rows = [
        ["ZZ", "99", "0", "Vila 0", "1.250"],
        *make_municipality_rows(4, state_code="98"),
    ]
    regional_files = {
        "a.xlsx": make_xlsx_file(
            {"M": [POPULATION_HEADER, *make_municipality_rows(5)]}
        ),
        "b.xlsx": make_xlsx_file({"M": [POPULATION_HEADER, *mismatched_rows]}),
    }
    input_dir = write_tables(
        tmp_path,
        regional_workbooks=make_file_rows(regional_files),
        population_sheets=make_sheet_rows(
            "n.xls", 0, "M", [POPULATION_HEADER, *make_municipality_rows(500)]
        ),
    )
    assert_rows_equal(
        regional_population_differences(spark, input_dir),
        [
            ("9900000", 2, 1000.0, 1250.0, 1000.0, 0.25),
            *((f"990000{i}", 1, 1000.0, 1000.0, 1000.0, 0.0) for i in range(1, 5)),
            *((f"980000{i}", 1, 1000.0, 1000.0, None, None) for i in range(4)),
        ],
    )


def test_directory_without_workbooks_raises(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, regional_workbooks=make_file_rows({"notes.txt": b"x"})
    )
    with pytest.raises(SourceError, match="no .xls or .xlsx workbook"):
        decode_workbook_cells(spark, input_dir)


@pytest.mark.parametrize(
    "listed, loaded",
    [(500, "500 municipalities .* 'Municípios', row 1"), (499, "600 .* 'Brasil'")],
)
def test_header_detection_requires_500_municipality_codes(
    spark, tmp_path, job_log, listed, loaded
):
    sheets = {
        "Brasil": [POPULATION_HEADER, *make_municipality_rows(600)],
        "Resumo municipal": [POPULATION_HEADER, *make_municipality_rows(27)],
        "Municípios": [
            HEADER,
            POPULATION_HEADER,
            *make_municipality_rows(listed),
            ["(1) Nota", "", "N/A"],
        ],
    }
    files = {"a.xlsx": make_xlsx_file(sheets), "b.xlsx": make_xlsx_file({"M": [["x"]]})}
    write_files(tmp_path / "population_sheets", files)
    load_population(spark, str(tmp_path))
    assert re.search(loaded, job_log.text)
    assert "several population workbooks; using a.xlsx" in job_log.text


@pytest.mark.parametrize(
    "path, rows, message",
    [
        (
            "a.ods",
            [POPULATION_HEADER, *make_municipality_rows(500)],
            "no .xls or .xlsx workbook",
        ),
        (
            "a.xls",
            [POPULATION_HEADER, *make_municipality_rows(499)],
            r"Its sheets are \['Folha'\]",
        ),
        (
            "a.xls",
            [[" ".join(HEADER)], POPULATION_HEADER, *make_municipality_rows(500)],
            "row 0 has no .*NOME",
        ),
    ],
)
def test_invalid_national_workbook_raises(spark, tmp_path, path, rows, message):
    input_dir = write_tables(
        tmp_path, population_sheets=make_sheet_rows(path, 0, "Folha", rows)
    )
    with pytest.raises(SourceError, match=message):
        load_population(spark, input_dir)


def test_national_workbook_supports_legacy_xls(spark, tmp_path):
    files = {"z.xls": make_legacy_workbook(), "a.xlsx": make_xlsx_file({"M": [["x"]]})}
    write_files(tmp_path / "population_sheets", files)
    with pytest.raises(SourceError, match=r"z.xls has no header .* \['Dados'\]"):
        load_population(spark, str(tmp_path))
