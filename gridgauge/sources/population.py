"""Read municipal population from workbooks, detecting the sheet and row where the table starts."""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    exists,
    get,
    isnull,
    lit,
    min_by,
    nullif,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from gridgauge.errors import SourceError
from gridgauge.functions.cells import (
    contains_all,
    municipality_code,
    find_header_index,
    row_has_tokens,
)
from gridgauge.functions.numbers import parse_grouped_number
from gridgauge.functions.reuse import built_once
from gridgauge.functions.text import clean, fold_text, is_missing
from gridgauge.operators.joins import Lookup
from gridgauge.sources.files import report_skipped_files
from gridgauge.sources.layout import is_landed, read_landed, source_path
from gridgauge.sources.workbooks import READERS, read_workbooks
from gridgauge.storage.workspace import materialize

log = logging.getLogger(__name__)

# Minimum number of codes below a valid header. State-level summaries have far fewer.
NATIONAL_MIN_ROWS = 500
REGIONAL_MIN_ROWS = 5

# Normalized tokens that identify a header row, the sheets to try first, and each required column.
HEADER_TOKENS = ("COD", "MUNIC", "POPULA")
SHEET_TOKEN = "MUNIC"
COLUMN_TOKENS = {
    "state_column": ("COD", "UF"),
    "code_column": ("COD", "MUNIC"),
    "name_column": ("NOME",),
    "population_column": ("POPULACAO",),
}

_SHEET_KEYS = ["file_path", "sheet_index"]


def load_population(
    spark: SparkSession, data_dir: str, min_rows: int = NATIONAL_MIN_ROWS
) -> DataFrame:
    """Load population by municipality code from the national workbook."""
    return national_population(population_sheets(spark, data_dir), min_rows).rows


def load_regional_population(
    spark: SparkSession, data_dir: str, min_rows: int = REGIONAL_MIN_ROWS
) -> DataFrame:
    """Load the population table from each regional workbook, reporting those without one."""
    rows = read_workbooks(spark, source_path(spark, data_dir, "regional_workbooks"))
    return extract_population_tables(rows, min_rows)


def workbook_header_candidates(
    spark: SparkSession, data_dir: str, min_rows: int = NATIONAL_MIN_ROWS
) -> DataFrame:
    """List every candidate header row with its score and whether it was accepted and chosen."""
    return score_header_candidates(population_sheets(spark, data_dir), min_rows).select(
        *_SHEET_KEYS,
        "sheet_name",
        "row_index",
        "code_column",
        "codes_below",
        "accepted",
        "chosen",
    )


def population_load_audit(
    spark: SparkSession, data_dir: str, min_rows: int = NATIONAL_MIN_ROWS
) -> DataFrame:
    """Return each national workbook's detected header and its counts of rows found and kept."""
    rows = population_sheets(spark, data_dir)
    headers = materialize(workbook_headers(rows, min_rows))
    counts = (
        _rows_below_header(rows, headers)
        .groupBy("file_path")
        .agg(count("*").alias("found"), count_if(_is_valid_row()).alias("kept"))
    )
    status = col("status")
    return headers.join(counts, "file_path", "left").select(
        "file_path",
        col("file_path").eqNullSafe(_choose_workbook(rows).preferred).alias("in_use"),
        status,
        col("header_sheet").alias("sheet_name"),
        "header_row",
        when(status != "no_header", coalesce("found", lit(0))).alias("rows_found"),
        when(status == "ok", coalesce("kept", lit(0))).alias("rows_kept"),
    )


def population_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sheet rows of the national workbooks in a data directory."""
    return read_population_sheets(
        spark, source_path(spark, data_dir, "population_sheets")
    )


def read_population_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read sheet rows from a landed table or a directory of ``.xls`` and ``.xlsx`` files."""
    if is_landed(path):
        return read_landed(spark, path, "population_sheets")
    rows = read_workbooks(spark, path, list(READERS))
    report_skipped_files(rows, "workbooks")
    # Keep a corrupt workbook's placeholder row to prevent a silent fallback to another edition.
    return rows.drop("reason")


def national_population(rows: DataFrame, min_rows: int = NATIONAL_MIN_ROWS) -> Lookup:
    """Extract the preferred workbook's table, raising ``SourceError`` if it has no valid one."""
    selection = _choose_workbook(rows)
    if selection.preferred is None:
        raise SourceError("The population source holds no .xls or .xlsx workbook.")
    if selection.has_several:
        log.warning(
            "There are several population workbooks; using %s", selection.preferred
        )
    rows = rows.filter(col("file_path") == selection.preferred)

    header = score_header_candidates(rows, min_rows).filter("chosen").first()
    if header is None:
        sheets = rows.agg(sort_array(collect_set("sheet_name"))).first()[0]
        raise SourceError(
            f"{selection.preferred} has no header with {min_rows} municipal codes below it. "
            f"Its sheets are {sheets}."
        )
    location = (
        f"{header.file_path}, sheet {header.sheet_name!r}, row {header.row_index}"
    )
    missing = [
        " + ".join(tokens)
        for name, tokens in COLUMN_TOKENS.items()
        if header[name] is None
    ]
    if missing:
        raise SourceError(f"The header at {location} has no column for {missing}.")

    table = rows.filter(
        (col("sheet_index") == header.sheet_index)
        & (col("row_index") > header.row_index)
    ).withColumns({name: lit(header[name]) for name in COLUMN_TOKENS})
    lookup = Lookup.of(
        table.filter(_is_valid_row()).select(*_population_columns()), rows=count("*")
    )
    log.info(
        "Population: %d municipalities loaded from %s", lookup.metrics["rows"], location
    )
    return lookup


def extract_population_tables(
    rows: DataFrame, min_rows: int = REGIONAL_MIN_ROWS
) -> DataFrame:
    """Extract the population table from each decoded workbook, reporting those without one."""
    tables, file_statuses = extract_tables_and_rejections(rows, min_rows)
    report_skipped_files(file_statuses, "workbooks")
    return tables


def extract_tables_and_rejections(
    rows: DataFrame, min_rows: int = REGIONAL_MIN_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows of all decoded workbooks, and file paths with any skip ``reason``."""
    headers = materialize(workbook_headers(rows.filter(isnull("reason")), min_rows))
    header_statuses = headers.select(
        "file_path", nullif("status", lit("ok")).alias("reason")
    )
    table = _rows_below_header(rows, headers.filter(col("status") == "ok")).filter(
        _is_valid_row()
    )
    return (
        table.select("file_path", "sheet_name", "row_index", *_population_columns()),
        rows.select("file_path", "reason").unionByName(header_statuses),
    )


def score_header_candidates(rows: DataFrame, min_rows: int) -> DataFrame:
    """Score the candidate header rows and flag the one to use in each workbook."""
    candidates = (
        rows.filter(_looks_like_header())
        .withColumn("names", _normalized_cells())
        .select(*_SHEET_KEYS, "sheet_name", "row_index", *_header_features())
    )
    # A bottom-up running count per column avoids joining every candidate to every later row.
    cells = rows.select(
        *_SHEET_KEYS, "row_index", posexplode("cells").alias("code_column", "cell")
    )
    non_empty_cells = cells.filter(~is_missing(col("cell")))
    bottom_up_window = Window.partitionBy(*_SHEET_KEYS, "code_column").orderBy(
        desc("row_index")
    )
    codes_below = count("cell").over(
        bottom_up_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    scored = (
        candidates.unionByName(non_empty_cells, allowMissingColumns=True)
        .withColumn("codes_below", codes_below)
        .filter(isnull("cell"))
        .withColumn("accepted", col("codes_below") >= min_rows)
    )
    ranking_window = Window.partitionBy("file_path").orderBy(
        desc("accepted"), desc("on_likely_sheet"), "sheet_index", "row_index"
    )
    is_chosen = col("accepted") & (row_number().over(ranking_window) == 1)
    return scored.withColumn("chosen", is_chosen).drop("cell", "on_likely_sheet")


def workbook_headers(rows: DataFrame, min_rows: int) -> DataFrame:
    """Return one row per workbook with its ``status``, header location and column indexes."""
    chosen_headers = score_header_candidates(rows, min_rows).filter("chosen")
    status = (
        when(isnull("row_index"), "no_header")
        .when(exists(array(*COLUMN_TOKENS), isnull), "missing_column")
        .otherwise("ok")
    )
    workbooks = rows.select("file_path").distinct()
    return workbooks.join(chosen_headers, "file_path", "left").select(
        *_SHEET_KEYS,
        col("sheet_name").alias("header_sheet"),
        col("row_index").alias("header_row"),
        *COLUMN_TOKENS,
        status.alias("status"),
    )


def _choose_workbook(rows: DataFrame) -> Row:
    """Return the preferred workbook (first ``.xls``, else ``.xlsx``) and whether others exist."""
    path = col("file_path")
    workbooks = rows.filter(path.endswith(".xls") | path.endswith(".xlsx"))
    return workbooks.agg(
        min_by(path, struct(path.endswith(".xlsx"), path)).alias("preferred"),
        (F.min(path) != F.max(path)).alias("has_several"),
    ).first()


def _rows_below_header(rows: DataFrame, headers: DataFrame) -> DataFrame:
    return rows.join(headers, _SHEET_KEYS).filter(col("row_index") > col("header_row"))


@built_once
def _looks_like_header() -> Column:
    return row_has_tokens(col("cells"), HEADER_TOKENS)


@built_once
def _normalized_cells() -> Column:
    return transform("cells", fold_text)


@built_once
def _header_features() -> tuple[Column, ...]:
    def find_column_index(tokens: tuple[str, ...]) -> Column:
        return find_header_index(col("names"), lambda name: contains_all(name, tokens))

    return (
        fold_text(col("sheet_name")).contains(SHEET_TOKEN).alias("on_likely_sheet"),
        *(
            find_column_index(tokens).alias(name)
            for name, tokens in COLUMN_TOKENS.items()
        ),
    )


@built_once
def _is_valid_row() -> Column:
    has_codes = ~is_missing(_cell("state_column")) & ~is_missing(_cell("code_column"))
    return has_codes & parse_grouped_number(_cell("population_column")).isNotNull()


@built_once
def _population_columns() -> tuple[Column, ...]:
    return (
        municipality_code(_cell("state_column"), _cell("code_column")).alias(
            "municipality_code"
        ),
        clean(_cell("name_column")).alias("municipality_name"),
        parse_grouped_number(_cell("population_column")).alias("population"),
    )


def _cell(index_column: str) -> Column:
    return get("cells", index_column)
