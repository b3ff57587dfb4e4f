"""Chunk and repartition files so that parsing uses all cores, even when file sizes are skewed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    encode,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    try_validate_utf8,
    when,
)

from gridgauge.operators.shaping import with_columns_no_pushdown
from gridgauge.sources.delimited import UTF_8

LARGE_FILE_BYTES = 1024 * 1024
RECORDS_PER_CHUNK = 5000


@dataclass(frozen=True)
class TextFormat:
    """A file's encoding and the regexes for its header and one record, including line endings."""

    encoding: str
    head: str
    record: str

    def decode(self, content: Column) -> Column:
        """Decode file content to text, or null if the bytes are invalid in this encoding."""
        if self.encoding == UTF_8:
            return try_validate_utf8(content.cast("string"))
        return F.decode(content, self.encoding)


def distribute_files(
    files: DataFrame, text_format: TextFormat | None = None
) -> DataFrame:
    """Repartition files for parsing, splitting large ones into chunks if a format is given.

    Chunks are always repartitioned. Unsplit files are shuffled only when there are too few input
    partitions to keep all cores busy, since parsing costs far more than reading.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    is_large = col("size_bytes") > LARGE_FILE_BYTES
    unsplit_files = files if text_format is None else files.filter(~is_large)
    if files.rdd.getNumPartitions() <= parallelism:
        unsplit_files = unsplit_files.repartition(parallelism, "file_path")
    if text_format is None:
        return unsplit_files
    chunks = chunk_files(files.filter(is_large), text_format).repartition(
        parallelism, "file_path", "piece"
    )
    return unsplit_files.unionByName(chunks.drop("piece"))


def chunk_files(
    files: DataFrame, text_format: TextFormat, records: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Split each file into numbered chunks that keep the original path.

    Each chunk has the file's header and up to ``records`` records, so it parses like any other file.
    """
    content = col("file_bytes")
    parts = col("parts")
    text = text_format.decode(content)
    split_pattern = (
        rf"\A{text_format.head}|(?!\z)(?:{text_format.record}){{1,{records}}}+"
    )
    with_parts = files.withColumn(
        "parts", regexp_extract_all(text, lit(split_pattern), 0)
    )
    sections = with_columns_no_pushdown(
        with_parts,
        file_bytes=when(parts.isNull(), content),
        head=get(parts, 0),
        bodies=F.slice(parts, 2, array_size(parts)),
    )
    chunks = sections.select(
        *files.columns, "head", posexplode_outer("bodies").alias("piece", "body")
    )
    chunk_bytes = encode(concat_ws("", "head", "body"), text_format.encoding)
    return chunks.withColumn("file_bytes", coalesce(content, chunk_bytes)).drop(
        "head", "body"
    )
