"""Read large semicolon-delimited files that share the same header."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from gridgauge.errors import SourceError
from gridgauge.functions.text import WHITE_SPACE

# Semicolon-delimited, with a header row and quotes escaped by doubling.
DIALECT = {"sep": ";", "header": True, "quote": '"', "escape": '"'}

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Set to "false" to skip the multiline detection scan when no field contains a line break.
LINE_BREAKS_SETTING = "spark.gridgauge.csv.quotedLineBreaks"

_UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^;]*+;)*+(?:"[^"]*+")*+"'


def read_delimited(
    spark: SparkSession,
    paths: Sequence[str],
    headers: Mapping[str, str],
    encoding: str,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read the columns in ``headers`` (column name to source header) as strings.

    Headers are matched in any order after trimming. Other columns, named or not, are dropped.
    In files with CRLF line endings, Spark reads a quoted CRLF as a line feed.
    """
    raw_df = _read_table(spark, list(paths), encoding)
    source_columns = {
        name.strip(WHITE_SPACE): name for name in reversed(raw_df.columns)
    }
    missing = [
        name
        for column, name in headers.items()
        if name not in source_columns and column not in optional
    ]
    if missing:
        raise SourceError(
            f"{paths[0]} lacks the columns {missing}; its header has {raw_df.columns}."
        )
    columns = {
        column: (
            raw_df[f"`{source_columns[name]}`"]
            if name in source_columns
            else lit(None).cast("string")
        )
        for column, name in headers.items()
    }
    return raw_df.select(*(expr.alias(column) for column, expr in columns.items()))


def _read_table(spark: SparkSession, paths: list[str], encoding: str) -> DataFrame:
    """Read CSV files, using ``multiLine`` only where needed because it makes files unsplittable."""

    def read_csv(multiline: bool) -> DataFrame:
        return spark.read.csv(
            paths,
            **DIALECT,
            encoding=encoding,
            multiLine=multiline,
            enforceSchema=False,
        )

    if spark.conf.get(LINE_BREAKS_SETTING, "true") == "false":
        return read_csv(multiline=False)
    line = col("value")
    file_path = col("_metadata.file_path")
    unclosed_lines = spark.read.text(paths).filter(
        line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    multiline_paths = unclosed_lines.agg(collect_set(file_path)).first()[0]
    if not multiline_paths:
        return read_csv(multiline=False)
    is_multiline = file_path.isin(multiline_paths)
    return (
        read_csv(multiline=True)
        .filter(is_multiline)
        .union(read_csv(multiline=False).filter(~is_multiline))
    )
