"""Store a corpus as binary files of token ids, in ascending order of ``doc_id``.

Each token id is replaced by its corpus-wide frequency rank, so the 256 most frequent take one
byte, and the ranks are encoded with ``varbyte``. Each file is named after the corpus offset of its
first token and can be decoded independently. It is a sequence of sections, each consisting of a
little-endian 64-bit length, a 32-bit CRC and the payload:

    the format name
    the token id of each rank, as 32-bit integers
    for each block of documents: the index (see ``INDEX_DTYPE``), control bytes and data bytes
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from gridgauge.errors import OutputError, ReconciliationError, SourceError
from gridgauge.llm import varbyte
from gridgauge.llm.arrays import Ragged, split_batches
from gridgauge.llm.tables import select_id_and_text, scratch_tables
from gridgauge.llm.tokenizing import Vocabulary
from gridgauge.storage import filesystem

FORMAT_NAME = b"ranked-stream-vbyte-1"
FILE_EXTENSION = ".tokens"
INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("start", "<i8"), ("n_tokens", "<u4")]
)


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 8_000_000,
) -> int:
    """Tokenize every ``text``, append ``end_id``, write the files and return the token count.

    A null or empty text produces only ``end_id``. Null ids sort first; rows with duplicate ids are
    all written, ordered by text hash. Documents are never split, so a file may exceed
    ``tokens_per_file``. ``output_dir`` must not exist, and must be on a filesystem that Arrow can
    write to. Files become visible only when complete, and task retries are idempotent.
    """
    spark = documents.sparkSession
    if filesystem.exists(spark, output_dir):
        raise OutputError(
            f"{output_dir} exists already; token files need a new folder."
        )
    vocabulary = Vocabulary.load(spark, tokenizer_path)
    vocab_size = max(vocabulary.size, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)

    with scratch_tables(spark) as materialize:
        tokens = materialize(
            _tokenize_and_sort(documents, vocabulary, end_id, id_dtype)
        )
        ids_by_rank = _rank_ids_by_frequency(tokens, vocab_size, id_dtype)
        # Collects only one row per sorted partition.
        partition_sizes = dict(
            sorted(tokens.groupBy("part").agg(F.sum("n_tokens")).collect())
        )
        partition_offsets = dict(
            zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
        )
        output_uri = filesystem.make_folder(spark, output_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ranks_by_id = np.zeros(vocab_size, "<u4")
            ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
            blocks = _iter_blocks(batches, partition_offsets, id_dtype, tokens_per_file)
            for file_start, file_blocks in groupby(blocks, key=itemgetter(0)):
                sections = [FORMAT_NAME, ids_by_rank.tobytes()]
                token_count = 0
                for _, index, ids in file_blocks:
                    sections += [
                        index.tobytes(),
                        *varbyte.encode(ranks_by_id.take(ids)),
                    ]
                    token_count += len(ids)
                _write_file(output_uri, f"{file_start:020d}{FILE_EXTENSION}", sections)
                yield pa.record_batch({"n_tokens": [token_count]})

        tokens_written = (
            tokens.mapInArrow(write_partition, "n_tokens long")
            .agg(F.sum("n_tokens"))
            .first()[0]
            or 0
        )
    if tokens_written != sum(partition_sizes.values()):
        raise ReconciliationError(
            f"{output_dir} got {tokens_written} of {sum(partition_sizes.values())} tokens."
        )
    filesystem.write_marker(spark, output_dir)
    return tokens_written


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    if not filesystem.has_marker(spark, input_dir):
        raise SourceError(f"{input_dir} holds no finished set of token files.")

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from decode_file(content.as_buffer())

    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter=f"*{FILE_EXTENSION}"
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return files.select("content").mapInArrow(decode_partition, schema)


def decode_file(content: bytes) -> Iterator[pa.RecordBatch]:
    """Yield a file's documents, one batch per block. A corrupt section raises ``ValueError``."""
    sections = _iter_sections(memoryview(content))
    if next(sections, None) != FORMAT_NAME:
        raise ValueError("This is no token file.")
    ids_by_rank = np.frombuffer(next(sections), "<u4")
    for index_bytes, control, data in zip(sections, sections, sections, strict=True):
        index = np.frombuffer(index_bytes, INDEX_DTYPE)
        token_counts = index["n_tokens"].astype(np.int64)
        ids = ids_by_rank.take(varbyte.decode(control, data, token_counts.sum()))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    index["doc_id"].copy(), mask=index["id_is_null"].copy()
                ),
                "start": index["start"].copy(),
                "n_tokens": token_counts,
                "ids": Ragged.of_sizes(ids, token_counts).to_binary(),
            }
        )


def _tokenize_and_sort(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Sort and tokenize documents, adding the partition id (``part``) and ``offset`` within it."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch, ids in vocabulary.encode(batches, end_id):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "offset": offset + ids.bounds[:-1],
                    "n_tokens": ids.sizes,
                    "ids": Ragged(ids.values.astype(id_dtype), ids.bounds).to_binary(),
                }
            )
            offset += len(ids.values)

    sorted_docs = select_id_and_text(documents).orderBy("doc_id", xxhash64("text"))
    schema = "doc_id long, part int, offset long, n_tokens long, ids binary"
    return sorted_docs.withColumn("part", spark_partition_id()).mapInArrow(
        encode_partition, schema
    )


def _rank_ids_by_frequency(
    tokens: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Collect the used ids (at most ``vocab_size``), sorted by descending frequency, then id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, by="ids"):
            counts += np.bincount(
                Ragged.of_binary(batch["ids"], id_dtype).values, None, vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(count_tokens, "id long, uses long")
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).collect()
    return np.array(
        [row.id for row in sorted(totals, key=lambda row: (-row.uses, row.id))], "<u4"
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
    partition_offsets: dict[int, int],
    id_dtype: np.dtype,
    tokens_per_file: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (file start offset, index, token ids) for each block of consecutive documents."""
    file_start = expected_start = -1
    for batch in split_batches(batches, by="ids"):
        ids = Ragged.of_binary(batch["ids"], id_dtype)
        index = np.zeros(len(batch), INDEX_DTYPE)
        index["doc_id"] = batch["doc_id"].fill_null(0)
        index["id_is_null"] = batch["doc_id"].is_null()
        index["n_tokens"] = ids.sizes
        starts = batch["offset"].to_numpy() + [
            partition_offsets[p] for p in batch["part"].to_pylist()
        ]
        index["start"], ends = starts, starts + ids.sizes
        is_boundary = (starts[1:] != ends[:-1]) | (
            np.diff(starts // tokens_per_file) != 0
        )
        for start_row, end_row in pairwise(
            [0, *np.flatnonzero(is_boundary) + 1, len(batch)]
        ):
            start = int(starts[start_row])
            if (
                start != expected_start
                or start // tokens_per_file != file_start // tokens_per_file
            ):
                file_start = start
            expected_start = ends[end_row - 1]
            yield file_start, index[start_row:end_row], ids.values[
                ids.bounds[start_row] : ids.bounds[end_row]
            ]


def _write_file(output_uri: str, filename: str, sections: Iterable[bytes]) -> None:
    fs, output_dir = FileSystem.from_uri(output_uri)
    temp_path = f"{output_dir}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        for section in sections:
            stream.write(
                struct.pack("<QI", len(section), zlib.crc32(section)) + section
            )
    fs.move(temp_path, f"{output_dir}/{filename}")


def _iter_sections(content: memoryview) -> Iterator[bytes]:
    while content:
        size, checksum = struct.unpack("<QI", bytes(content[:12]).ljust(12, b"\xff"))
        section = bytes(content[12 : 12 + size])
        content = content[12 + size :]
        if len(section) != size or zlib.crc32(section) != checksum:
            raise ValueError("A section of the token file is cut off or damaged.")
        yield section
