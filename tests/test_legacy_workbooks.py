"""Round-trip tests for workbooks in the legacy XLS format."""

from gridgauge.sources import xls
from gridgauge.sources.population import load_population, population_sheets
from tests.support.building import write_files
from tests.support.comparing import assert_rows_equal, collect_rows
from tests.support.xls_writer import make_xls_file


def test_xls_round_trip_preserves_cells():
    cells = [
        (n, n % 7, f" São {n} \U0001f600" if n % 2 else str(n)) for n in range(3000)
    ]
    sheets = {"Vazia": [], "Municípios": cells}
    assert dict(xls.read_sheets(make_xls_file(sheets))) == sheets


def test_loads_national_workbook_from_xls(spark, sample_dir, tmp_path):
    workbook_df = population_sheets(spark, sample_dir).filter(
        "file_path = 'estimativa_2025.xls'"
    )
    sheets = {}
    for row in workbook_df.orderBy("sheet_index").collect():
        cells = [
            (row.row_index, column, text)
            for column, text in enumerate(row.cells)
            if text
        ]
        sheets.setdefault(row.sheet_name, []).extend(cells)
    data_dir = write_files(
        tmp_path, {"population_sheets/national.xls": make_xls_file(sheets)}
    )
    assert_rows_equal(
        load_population(spark, data_dir),
        collect_rows(load_population(spark, sample_dir)),
    )
