"""Reader and writer for the dashboard's CSV export of the outage table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from gridgauge.errors import OutputError
from gridgauge.functions.numbers import format_decimal_comma, parse_measure
from gridgauge.functions.reuse import built_once
from gridgauge.sources.delimited import DIALECT, UTF_8
from gridgauge.storage.filesystem import count_glob_matches

# Maps outage table columns to the dashboard's CSV headers, in output order.
HEADERS = {
    "set_id": "IdeConjUndConsumidoras",
    "set_name": "DscConjUndConsumidoras",
    "utility": "SigAgente",
    "municipality_code": "CodMunicipio",
    "municipality_name": "NomeMunicipioIBGE",
    "state": "SigUF",
    "year": "Ano",
    "month": "Mes",
    "indicator": "SigIndicador",
    "value": "ValorIndicador",
    "population": "PopulacaoEstimada",
    "mean_rain_mm": "PrecipitacaoMediaMM",
    "max_gust_ms": "RajadaMaximaMS",
    "heavy_rain_hours": "HorasComChuvaForte",
    "station_count": "NumEstacoes",
}

# Quoted fields may contain newlines, so files are not splittable and each is read by one task.
ROWS_PER_FILE = 250_000

_DECIMAL_COLUMNS = ("value", "population", "mean_rain_mm", "max_gust_ms")
_INTEGER_COLUMNS = ("year", "month", "heavy_rain_hours", "station_count")
_CSV_OPTIONS = {**DIALECT, "encoding": UTF_8, "lineSep": "\n"}
_EXPORT_FILES_GLOB = "{part-*.csv,_*,.*.crc}"


def with_decimal_commas(rows: DataFrame) -> DataFrame:
    """Format every double column as a string with a decimal comma."""
    return rows.select(
        [
            _format_decimal_column(name) if dtype == "double" else name
            for name, dtype in rows.dtypes
        ]
    )


def write_dashboard_csv(outages_df: DataFrame, folder: str) -> None:
    """Write the outage table as CSV files with decimal commas, overwriting any previous export.

    Each file has at most ``ROWS_PER_FILE`` records. Raises ``OutputError`` if ``folder`` contains
    anything other than an export, since the overwrite would delete it.
    """
    spark = outages_df.sparkSession
    if count_glob_matches(spark, f"{folder}/*") > count_glob_matches(
        spark, f"{folder}/{_EXPORT_FILES_GLOB}"
    ):
        raise OutputError(
            f"{folder} holds more than an earlier export, so it is not replaced."
        )
    export_df = with_decimal_commas(outages_df.select(*HEADERS)).toDF(*HEADERS.values())
    export_df.write.mode("overwrite").option(
        "maxRecordsPerFile", ROWS_PER_FILE
    ).options(
        **_CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(
        folder
    )


def read_dashboard_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV export, preserving the raw indicator value string in ``value_text``."""

    def parse_column(name: str) -> Column:
        raw_value = col(HEADERS[name])
        if name in _DECIMAL_COLUMNS:
            return parse_measure(raw_value)
        return raw_value.cast("long") if name in _INTEGER_COLUMNS else raw_value

    schema = ", ".join(f"{header} string" for header in HEADERS.values())
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    return reader.csv(folder).select(
        *(parse_column(name).alias(name) for name in HEADERS),
        col(HEADERS["value"]).alias("value_text"),
    )


@built_once
def _format_decimal_column(name: str) -> Column:
    return format_decimal_comma(col(name)).alias(name)
