"""Builders for small test inputs. All names and values in the tests are synthetic."""

import csv
import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from gridgauge.sources.layout import SCHEMAS

DEFAULT_ARRIVAL_TIME = datetime(2026, 1, 15)
BASE_TIMESTAMP = datetime(2025, 1, 1)
POPULATION_HEADER = [
    "UF",
    "COD. UF",
    "COD. MUNIC",
    "NOME DO MUNICÍPIO",
    "POPULAÇÃO ESTIMADA",
]
STATION_HEADER = (
    "Data;Hora UTC;PRECIPITAÇÃO TOTAL, HORÁRIO (mm);VENTO, RAJADA MAXIMA (m/s);"
)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each source as a landed Parquet table and return the data directory."""
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_parquet(path: Path, source: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the source's schema."""
    columns = [column.split() for column in SCHEMAS[source].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_files(directory: Path, files: dict[str, bytes]) -> str:
    """Write raw files under a directory and return its path."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def make_file_rows(
    files: dict[str, bytes], arrived_at: datetime = DEFAULT_ARRIVAL_TIME
) -> list[tuple]:
    """Build one landed table row per file."""
    return [(path, arrived_at, content) for path, content in files.items()]


def make_indicator_row(
    set_id, indicator, year, month, value, published="2026-01-25", utility="U", name="N"
):
    """Build a raw indicator row."""
    raw_value = (
        value
        if value is None or isinstance(value, str)
        else repr(value).replace(".", ",")
    )
    return (
        set_id,
        name,
        utility,
        "1",
        indicator,
        str(year),
        str(month),
        raw_value,
        published,
    )


def make_feed_message(
    message_id, station, hour, rain="0", gust="1", wind="1", humidity="50", delay=0.1
):
    """Build a raw feed message observed ``hour`` hours after ``BASE_TIMESTAMP``.

    The message is received ``delay`` hours after the observation.
    """
    observed_at = timestamp_at_hour(hour)
    day = f"{observed_at:%Y/%m/%d}"
    time = f"{observed_at:%H}00 UTC"
    return (
        message_id,
        station,
        day,
        time,
        rain,
        gust,
        wind,
        humidity,
        timestamp_at_hour(hour + delay),
    )


def timestamp_at_hour(hour: float) -> datetime:
    """Return the timestamp ``hour`` hours after ``BASE_TIMESTAMP``."""
    return BASE_TIMESTAMP + timedelta(hours=hour)


def live_station(code, state="AA", latitude="0", longitude="0") -> tuple:
    """Build a row for the live station registry."""
    return (code, code, state, "R1", latitude, longitude, "10", "01/01/20")


def make_sheet_rows(
    path: str, sheet_index: int, name: str, rows: Iterable[list]
) -> list[tuple]:
    """Build the landed table rows for one worksheet."""
    return [
        (path, sheet_index, name, row_index, cells)
        for row_index, cells in enumerate(rows)
    ]


def make_municipality_rows(count: int, state_code: str = "99") -> list[list[str]]:
    """Build worksheet rows for municipalities with a population of 1000 each."""
    return [
        ["ZZ", state_code, str(index), f"Vila {index}", "1.000"]
        for index in range(count)
    ]


def make_station_file(
    state, name, code, lines, header=STATION_HEADER, line_end="\n", latitude="-30,05"
) -> bytes:
    """Build a station archive file with the standard metadata preamble."""
    preamble = [
        "REGIAO:;S",
        f"UF:;{state}",
        f"ESTACAO:;{name}",
        f"CODIGO (WMO):;{code}",
        f"LATITUDE:;{latitude}",
        "LONGITUDE:;-51,17",
        "ALTITUDE:;41,18",
        "DATA DE FUNDACAO:;22/09/00",
    ]
    text = "".join(line + line_end for line in [*preamble, header, *lines])
    return text.encode("latin-1", "ignore")


def make_csv_file(
    rows: Iterable[Sequence], encoding: str = "utf-8", **dialect
) -> bytes:
    """Serialize rows as semicolon-delimited CSV."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", **dialect).writerows(rows)
    return buffer.getvalue().encode(encoding)


def make_xlsx_file(
    sheets: dict[str, list[list] | str], shared_strings: str = ""
) -> bytes:
    """Build an XLSX workbook from each sheet's text rows or raw ``sheetData`` XML.

    Worksheet parts are numbered in reverse tab order.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheets_xml = ""
    rels_xml = (
        f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="/xl/s.xml"/>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for sheet_index, (name, rows) in enumerate(sheets.items()):
            part = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
            sheet_data = (
                rows if isinstance(rows, str) else "".join(map(_make_xml_row, rows))
            )
            xml = f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>"
            archive.writestr(f"xl/{part}", xml)
            sheets_xml += f'<sheet name="{name}" r:id="r{sheet_index}"/>'
            rels_xml += f'<Relationship Id="r{sheet_index}" Type="{rels_ns}/worksheet" Target="{part}"/>'
        workbook = f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr("xl/s.xml", f"<sst {main_xmlns}>{shared_strings}</sst>")
    return buffer.getvalue()


def _make_xml_row(cells: list[str]) -> str:
    inline_cells = (
        f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' for text in cells
    )
    return f"<row>{''.join(inline_cells)}</row>"
