"""Detect benchmark contamination in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is its minimum k-gram hash. A window that occurs in both a
document and a benchmark item has the same fingerprint in both, so joining on fingerprints has no
false negatives. Each fingerprint is stored with its surrounding words, and matches are extended
over them word by word, so hash collisions cannot cause false positives.

The corpus is scanned once and its texts are never shuffled: a fixed-size bit filter drops nearly
all fingerprints absent from the benchmark. A larger benchmark only makes it less selective.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from gridgauge.llm.arrays import Ragged, concat_ranges, sizes_to_offsets, split_batches
from gridgauge.llm.tables import (
    select_id_and_text,
    null_to_empty,
    scratch_tables,
    store,
)
from gridgauge.llm.words import NON_ALPHANUMERIC, Words, hash_shingles
from gridgauge.operators.joins import splittable_join

WINDOW_WORDS = 10
GRAM_WORDS = 6

_FILTER_BITS = 1 << 26
_FINGERPRINT_SCHEMA = "width int, fingerprint long, position long, before array<binary>, onward array<binary>"
# The text hash distinguishes rows with duplicate ids.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find the words in each document that fall in a window shared with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    Null and empty texts have no words, in either input.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``hit_words`` (sorted zero-based positions) and
    ``item_ids`` (sorted strings) for each row. Duplicate items count once. An item with a null id
    contributes to ``hit_words`` but not to ``item_ids``.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        item_fingerprints = materialize(
            _fingerprint_benchmark_items(benchmark, window_words, gram_words)
        )
        doc_fingerprints = materialize(
            _fingerprint_documents(documents, item_fingerprints, gram_words)
        )
        candidates = doc_fingerprints.select(*_DOCUMENT_KEYS, inline("fingerprints"))
        matches = splittable_join(
            candidates, item_fingerprints, ["width", "fingerprint"]
        )
        spans = matches.select(
            *_DOCUMENT_KEYS,
            "item_id",
            "width",
            (col("position") - _common_prefix_length("before", "item_before")).alias(
                "start"
            ),
            (col("position") + _common_prefix_length("onward", "item_onward")).alias(
                "end"
            ),
        ).filter("end - start >= width")
        matched_words = spans.withColumn(
            "word", explode(sequence("start", col("end") - 1))
        )
        hits = matched_words.groupBy(struct(*_DOCUMENT_KEYS).alias("document")).agg(
            sort_array(collect_set("word")).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        word_counts = doc_fingerprints.select(
            struct(*_DOCUMENT_KEYS).alias("document"), "n_words"
        )
        array_cols = [
            coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
        ]
        return store(
            word_counts.join(hits, "document", "left").select(
                "document.*", "n_words", *array_cols
            )
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which ``find_benchmark_overlap`` finds a match, preserving all columns."""
    overlap = find_benchmark_overlap(documents, benchmark, window_words)
    contaminated = store(
        overlap.filter(size("hit_words") > 0).select(*_DOCUMENT_KEYS).distinct()
    )
    same_text = xxhash64(null_to_empty(documents["text"])) == contaminated["text_hash"]
    return documents.join(
        contaminated,
        documents["doc_id"].eqNullSafe(contaminated["doc_id"]) & same_text,
        "anti",
    )


def winnow(grams: Ragged, window_size: int) -> np.ndarray:
    """Return the indices of the minimum hashes of every full sliding window within each row."""
    count = len(grams.values)
    padded = np.pad(grams.values, (0, window_size))
    minima = grams.values.copy()
    for offset in range(1, window_size):
        np.minimum(minima, padded[offset : offset + count], out=minima)
    partial_window_counts = np.minimum(grams.sizes, window_size - 1)
    is_full_window = np.ones(count, bool)
    is_full_window[
        concat_ranges(grams.bounds[1:] - partial_window_counts, partial_window_counts)
    ] = False
    is_selected = np.zeros(count + window_size, bool)
    for offset in range(window_size):
        is_selected[offset : offset + count] |= is_full_window & (
            padded[offset : offset + count] == minima
        )
    return np.flatnonzero(is_selected)


def _compute_fingerprints(
    words: Words,
    hashes: Ragged,
    width: int,
    gram_words: int,
    bit_filter: np.ndarray | None = None,
) -> tuple[np.ndarray, pa.StructArray]:
    """Return (row indices, fingerprints) for all ``width``-word windows that pass the filter."""
    gram_size = min(gram_words, width)
    grams = hash_shingles(hashes, gram_size)
    selected = winnow(grams, width - gram_size + 1)
    if bit_filter is not None:
        slots = grams.values[selected].view(np.int64) & (_FILTER_BITS - 1)
        selected = selected[(bit_filter[slots >> 6] >> (slots & 63)) & 1 == 1]
    rows = np.searchsorted(grams.bounds, selected, side="right") - 1
    positions = selected - grams.bounds[rows]
    word_indices = words.bounds[rows] + positions
    lookbehind = np.minimum(positions, width - gram_size)
    lookahead = np.minimum(words.bounds[rows + 1] - word_indices, width)

    def build_word_lists(indices: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes).astype(np.int32), words.spelled(indices)
        )

    columns = {
        "width": np.full(len(selected), width, np.int32),
        "fingerprint": grams.values[selected].view(np.int64),
        "position": positions,
        # Store preceding words in reverse, so matches extend by common prefix in both directions.
        "before": build_word_lists(
            -concat_ranges(1 - word_indices, lookbehind), lookbehind
        ),
        "onward": build_word_lists(concat_ranges(word_indices, lookahead), lookahead),
    }
    return rows, pa.record_batch(columns).to_struct_array()


def _fingerprint_benchmark_items(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], NON_ALPHANUMERIC)
            hashes = words.hashes()
            widths = np.minimum(hashes.sizes, window_words)
            for width in np.unique(widths[widths > 0]).tolist():
                rows, fingerprints = _compute_fingerprints(
                    words, hashes, width, gram_words
                )
                output_batch = pa.record_batch(
                    {"item_id": batch["item_id"].take(rows), "found": fingerprints}
                )
                yield output_batch.filter(widths[rows] == width)

    items = benchmark.select(
        col("item_id").cast("string"), null_to_empty("text").alias("text")
    )
    return (
        items.mapInArrow(
            fingerprint_partition,
            f"item_id string, found struct<{_FINGERPRINT_SCHEMA}>",
        )
        .select("item_id", "found.*")
        .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
        .drop("position")
        .distinct()
    )


def _fingerprint_documents(
    documents: DataFrame, item_fingerprints: DataFrame, gram_words: int
) -> DataFrame:
    """Return each document's word count and the fingerprints that may match a benchmark item."""
    widths = sorted(item_fingerprints.agg(collect_set("width")).first()[0]) or [1]
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bit_filter(item_fingerprints)
    )

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], NON_ALPHANUMERIC)
            hashes = words.hashes()
            fingerprints = [
                _compute_fingerprints(
                    words, hashes, width, gram_words, broadcast_filter.value
                )
                for width in widths
            ]
            columns = {
                "n_words": hashes.sizes,
                "fingerprints": _group_by_row(fingerprints, len(batch)),
            }
            yield pa.record_batch(
                {name: batch[name] for name in _DOCUMENT_KEYS} | columns
            )

    keyed_docs = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    base_schema = "doc_id long, text_hash long, n_words long"
    return keyed_docs.mapInArrow(
        fingerprint_partition,
        f"{base_schema}, fingerprints array<struct<{_FINGERPRINT_SCHEMA}>>",
    )


def _group_by_row(
    fingerprints: Sequence[tuple[np.ndarray, pa.StructArray]], row_count: int
) -> pa.Array:
    rows = np.concatenate([rows for rows, _ in fingerprints])
    values = pa.concat_arrays([values for _, values in fingerprints]).take(
        np.argsort(rows, kind="stable")
    )
    offsets = sizes_to_offsets(np.bincount(rows, minlength=row_count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _build_bit_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a bitset indexed by each fingerprint's low bits: 8 MB regardless of the item count."""
    slots = item_fingerprints.select(
        col("fingerprint").bitwiseAND(_FILTER_BITS - 1).alias("slot")
    )
    by_word = slots.groupBy(shiftright("slot", 6).alias("word"))
    bitmasks = by_word.agg(
        expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits")
    ).toArrow()
    bit_filter = np.zeros(_FILTER_BITS // 64, np.int64)
    bit_filter[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bit_filter


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1
