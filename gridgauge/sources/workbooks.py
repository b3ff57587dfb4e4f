"""Read directories of spreadsheet files into a DataFrame of sheet rows.

Spark has no spreadsheet reader, so each file is decoded in Python within its task. Table
detection and cleaning are done downstream with native Spark operators.
"""

import struct
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridgauge.errors import SourceError
from gridgauge.operators.tasks import register_pickle_by_value
from gridgauge.sources import xls, xlsx
from gridgauge.sources.files import read_files, report_skipped_files
from gridgauge.sources.layout import SCHEMAS, source_path
from gridgauge.sources.pieces import distribute_files
from gridgauge.storage.workspace import materialize_with_metrics

register_pickle_by_value(__name__, xls.__name__, xlsx.__name__)

READERS = {"xls": xls.read_sheets, "xlsx": xlsx.read_sheets}

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-empty cell in the regional ``.xlsx`` workbooks."""
    sheet_rows_df = read_workbooks(
        spark, source_path(spark, data_dir, "regional_workbooks")
    )
    report_skipped_files(sheet_rows_df, "workbooks")
    return explode_workbook_cells(sheet_rows_df)


def read_workbooks(
    spark: SparkSession, path: str, formats: Sequence[str] = ("xlsx",)
) -> DataFrame:
    """Read sheet rows from a directory or landed table of workbooks."""
    return decode_workbooks(
        distribute_files(read_files(spark, path, list(READERS))), formats
    )


def decode_workbooks(files_df: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Materialize ``extract_sheet_rows`` for reuse downstream. Raise if no file is a workbook."""
    is_workbook = col("file_path").rlike(r"\.xlsx?\z")
    sheet_rows_df, metrics = materialize_with_metrics(
        extract_sheet_rows(files_df, formats), any=bool_or(is_workbook)
    )
    if not metrics["any"]:
        raise SourceError("There is no .xls or .xlsx workbook among the files.")
    return sheet_rows_df


def extract_sheet_rows(
    files_df: DataFrame, formats: Sequence[str] = ("xlsx",)
) -> DataFrame:
    """Decode files in the given formats into one row of ``cells`` per non-empty sheet row.

    Each skipped file produces a single row with only its path and the skip ``reason``.
    """
    schema = StructType.fromDDL(f"{SCHEMAS['population_sheets']}, reason string")
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                rows = _decode_file(path, content.as_py(), formats)
                yield pa.RecordBatch.from_pylist(
                    [{"file_path": path, **row} for row in rows], arrow_schema
                )

    return files_df.select("file_path", "file_bytes").mapInArrow(decode_batches, schema)


def explode_workbook_cells(sheet_rows_df: DataFrame) -> DataFrame:
    """Explode sheet rows into one row per non-empty cell."""
    cells = posexplode("cells").alias("column_index", "cell_text")
    return sheet_rows_df.select(
        "file_path", "sheet_index", "sheet_name", "row_index", cells
    ).dropna(subset="cell_text")


def _decode_file(path: str, content: bytes, formats: Sequence[str]) -> list[dict]:
    extension = next((name for name in formats if path.endswith(f".{name}")), None)
    if extension is None:
        return [
            {"reason": "legacy_format" if path.endswith(".xls") else "other_format"}
        ]
    try:
        sheets = READERS[extension](content)
    except _CORRUPT_FILE_ERRORS:
        return [{"reason": "damaged"}]
    rows = [
        {
            "sheet_index": sheet_index,
            "sheet_name": name,
            "row_index": row_index,
            "cells": values,
        }
        for sheet_index, (name, cells) in enumerate(sheets)
        for row_index, values in _group_cells_by_row(cells)
    ]
    return rows or [{"reason": "no_cells"}]


def _group_cells_by_row(
    cells: list[tuple[int, int, str]],
) -> Iterator[tuple[int, list[str | None]]]:
    cells_by_row = defaultdict(dict)
    for row, column, text in cells:
        if text:
            cells_by_row[row][column] = text
    for row, text_by_column in cells_by_row.items():
        yield row, [
            text_by_column.get(column) for column in range(max(text_by_column) + 1)
        ]
