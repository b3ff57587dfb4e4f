"""SimHash fingerprints (Charikar, 2002) and all-pairs Hamming distance search (Manku, 2007)."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gridgauge.llm.arrays import (
    Ragged,
    mix64,
    concat_ranges,
    sizes_to_offsets,
    make_text_udf,
)
from gridgauge.llm.tables import store
from gridgauge.llm.tiles import TILE_KEYS, replicate_to_tiles
from gridgauge.llm.words import WHITE_SPACE, Words, hash_shingles
from gridgauge.operators.joins import splittable_join

FINGERPRINT_BITS = 64
MAX_HAMMING_DISTANCE = 3
TILE_ROWS = 1000

_TERM_WORDS = 2
_LENGTH_MASK = np.uint64(31)
_SIGNS_BY_BYTE = 2.0 * ((np.arange(256)[:, None] >> np.arange(8)) & 1) - 1


def simhash(text: Column | str) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text, or 0 if it is null or has no words.

    Terms are word bigrams, or the word itself for a one-word text. Each bit is a weighted majority
    vote of the term hashes, with ties giving 0. A term's weight grows with its log count and its
    length. Length is a proxy for rarity, so fingerprints do not depend on the rest of the corpus.
    """
    return make_text_udf(_compute_fingerprints, "long")(text)


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_similar_pairs(
    df: DataFrame, radius: int = MAX_HAMMING_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the unique pairs ``a`` < ``b`` of ``fingerprint`` values within the Hamming radius.

    Includes their ``distance``. Fingerprints are deduplicated and not expanded back to input rows.
    """
    neighbours_df = _find_neighbours(_count_by_fingerprint(df), radius, tile_rows)
    pairs_df = neighbours_df.select(
        col("fingerprint").alias("a"), explode("close.node").alias("b")
    )
    return pairs_df.filter("a < b").withColumn("distance", expr("bit_count(a ^ b)"))


def with_neighbour_counts(
    df: DataFrame, radius: int = MAX_HAMMING_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Set ``n_neighbours`` to the number of other rows with a ``fingerprint`` within the radius.

    Identical fingerprints and duplicate rows count. A null fingerprint matches nothing and gets a
    null count. The input is read twice, so materialize it first if it is expensive to compute.
    """
    fingerprints_df = _count_by_fingerprint(df)
    neighbour_row_count = aggregate(
        "close.copies", lit(0).cast("long"), lambda acc, x: acc + x
    )
    near_counts_df = _find_neighbours(fingerprints_df, radius, tile_rows).select(
        "fingerprint", neighbour_row_count.alias("rows")
    )
    counts_df = near_counts_df.union(
        fingerprints_df.select("fingerprint", col("copies") - 1)
    ).filter("rows > 0")
    totals_df = counts_df.groupBy("fingerprint").agg(
        F.sum("rows").alias("n_neighbours")
    )
    keyed_df = df.drop("n_neighbours").select("fingerprint", struct("*").alias("row"))
    n_neighbours = when(col("fingerprint").isNotNull(), zeroifnull("n_neighbours"))
    joined_df = splittable_join(keyed_df, totals_df, ["fingerprint"], "left")
    return joined_df.select("row.*", n_neighbours.alias("n_neighbours"))


def build_table_masks(radius: int, key_blocks: int = 3) -> list[int]:
    """Return a signed 64-bit mask for each permuted table that selects the table's key blocks.

    Of ``radius + key_blocks`` blocks, two fingerprints within the radius match on at least
    ``key_blocks``, so they share a key in some table. Radius 3 gives 20 keys of about 32 bits.
    """
    blocks = np.array_split(
        np.arange(FINGERPRINT_BITS, dtype=np.uint64), radius + key_blocks
    )
    block_masks = [
        np.bitwise_or.reduce(np.uint64(1) << block).view(np.int64) for block in blocks
    ]
    return [
        int(np.bitwise_or.reduce(key_masks))
        for key_masks in combinations(block_masks, key_blocks)
    ]


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    words = Words.of(texts, WHITE_SPACE)
    terms = hash_shingles(words.hashes(), _TERM_WORDS)
    term_starts = concat_ranges(words.bounds[:-1], terms.sizes)
    term_ends = np.minimum(
        term_starts + _TERM_WORDS, np.repeat(words.bounds[1:], terms.sizes)
    )
    word_offsets = sizes_to_offsets(words.lengths)
    term_lengths = np.minimum(
        (word_offsets[term_ends] - word_offsets[term_starts]).astype(np.uint64),
        _LENGTH_MASK,
    )
    # Pack each term's length into the low bits of its hash so it is available after the sort.
    distinct, counts = Ragged(
        terms.values & ~_LENGTH_MASK | term_lengths, terms.bounds
    ).tally()
    weights = (distinct.values & _LENGTH_MASK).astype(float) * np.frexp(counts)[1]

    bin_offsets = 256 * distinct.owners
    n_bins = 256 * len(texts)
    hash_bytes = mix64(distinct.values).view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + byte, weights, n_bins).reshape(-1, 256)
        for byte in hash_bytes
    )
    votes = np.hstack([histogram @ _SIGNS_BY_BYTE for histogram in histograms])
    return pa.array(
        np.packbits(votes > 0, axis=1, bitorder="little").view(np.int64).ravel()
    )


def _count_by_fingerprint(df: DataFrame) -> DataFrame:
    non_null_df = df.select("fingerprint").dropna()
    return store(non_null_df.groupBy("fingerprint").agg(count("*").alias("copies")))


def _find_neighbours(
    fingerprints_df: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return the ``close`` neighbours of each ``fingerprint``, with one row per tile it probes.

    To avoid duplicates, a pair is reported only for the first table in which it shares a key.
    """
    masks = lit(build_table_masks(radius)).cast("array<long>")
    entries_df = fingerprints_df.select(
        "*", posexplode(masks).alias("table", "mask")
    ).select(
        xxhash64("table", col("fingerprint").bitwiseAND(col("mask"))).alias("group"),
        col("fingerprint").alias("node"),
        lit(1).alias("weight"),
        lit(True).alias("probes"),
        "table",
        "copies",
    )
    is_probe = col("is_probe")
    tiles_df = (
        replicate_to_tiles(entries_df, tile_rows)
        .groupBy(*TILE_KEYS, "table")
        .agg(
            collect_list(when(is_probe, col("node"))).alias("probes"),
            collect_list(when(~is_probe, struct("node", "copies"))).alias("members"),
        )
    )

    def is_neighbour(member: Column) -> Column:
        diff_bits = member["node"].bitwiseXOR(col("fingerprint"))
        key_matches = transform(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0)
        is_first_table = array_position(key_matches, True) == col("table") + 1
        return (bit_count(diff_bits) <= radius) & (diff_bits != 0) & is_first_table

    probes_df = tiles_df.select(
        "table", "members", explode("probes").alias("fingerprint")
    )
    return probes_df.select(
        "fingerprint", F.filter("members", is_neighbour).alias("close")
    )
