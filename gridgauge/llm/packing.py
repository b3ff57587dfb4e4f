"""Pack documents into as few fixed-length training sequences as the solver can find.

Spark counts the chunks of each length. ``bin_completion`` plans the whole corpus from that
histogram, which has at most ``capacity`` rows. Spark then indexes the chunks within each length,
and that index determines each chunk's sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from gridgauge.llm.arrays import Ragged, concat_ranges
from gridgauge.llm.bin_completion import (
    MAX_SEARCH_STEPS,
    PackingPlan,
    solve_bin_packing,
)
from gridgauge.llm.tables import select_id_and_text, store
from gridgauge.llm.tokenizing import Vocabulary

SEQUENCE_TOKENS = 2048

_LEAST_SALTS, _PIECES_PER_SALT = 4096, 10_000


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one chunk containing
    only ``end_id``. Duplicate rows and rows with a null id are chunked like any other.
    """
    vocabulary = Vocabulary.load(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in vocabulary.encode(batches, end_id):
            chunk_counts = -(-ids.sizes // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            bounds = np.append(
                ids.bounds[row_indices] + chunk_indices * capacity, len(ids.values)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": Ragged(ids.values, bounds).to_binary(),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(documents).mapInArrow(chunk_batches, schema)


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    search_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other columns pass
    through, but existing ``sequence_id`` and ``offset`` columns are replaced. ``search_steps`` only
    limits the search for a better plan than best-fit decreasing; every chunk is always assigned.
    """
    chunks = store(chunks.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    slots = _build_slots(
        chunks.sparkSession, solve_bin_packing(histogram, capacity, search_steps)
    )

    num_salts = max(
        _LEAST_SALTS, max(histogram.values(), default=0) // _PIECES_PER_SALT
    )
    index = col("number") - col("first_number")
    in_slot = (
        (col("length") == col("slot_length")) & (index >= 0) & (index < col("places"))
    )
    return (
        _number_within_length(chunks, num_salts)
        .join(broadcast(slots), in_slot)
        .withColumn("nth", index)
        .select(
            "row.*",
            expr("first_sequence + nth div per_sequence").alias("sequence_id"),
            expr("first_offset + nth % per_sequence * length").alias("offset"),
        )
    )


def _number_within_length(chunks: DataFrame, num_salts: int) -> DataFrame:
    """Number chunks from 0 within each length, as ``row`` structs. Salting spreads skewed lengths."""
    salt = pmod(xxhash64("doc_id", "piece"), lit(num_salts))
    salted = chunks.select("length", salt.alias("salt"), struct("*").alias("row"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts = salted.groupBy("length", "salt").count()
    offsets = counts.select(
        "length", "salt", (running_count - col("count")).alias("earlier")
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    number = col("earlier") + row_number().over(salt_window) - 1
    return salted.join(offsets, ["length", "salt"]).select(
        "length", "row", number.alias("number")
    )


def _build_slots(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Map chunk number ranges to sequences and offsets, one row per packing pattern and length."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, count in Counter(pattern).items():
            rows.append(
                (
                    length,
                    assigned_counts[length],
                    count * num_sequences,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
    names = "slot_length first_number places per_sequence first_sequence first_offset".split()
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names=names))
