"""Near-duplicate document detection using MinHash with LSH banding.

1. Compute a signature for each document's shingle set from the minima of many universal hash
   functions. Documents with identical sets are collapsed into one representative.
2. Assign documents that match on a whole band of the signature to the same bucket.
3. Compare each document with its bucket leaders, the members most likely to match the others.
   This connects a large group of near duplicates in a linear number of comparisons.
4. If a bucket still spans several components, compare the documents outside the largest one with
   all the others, in bounded tiles. If there are many, ``prefix_filter`` first splits the bucket
   without false negatives, so no edge within a bucket is lost.

Each comparison checks the signatures first, then verifies on the full 64-bit shingle hash sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    max_by,
    struct,
    when,
)

from gridgauge.llm.arrays import Ragged, mix64, split_batches, make_text_udf
from gridgauge.llm.prefix_filter import build_prefix_buckets
from gridgauge.llm.stars import find_connected_components
from gridgauge.llm.tables import Materializer, select_id_and_text, scratch_tables, store
from gridgauge.llm.tiles import TILE_KEYS, replicate_to_tiles
from gridgauge.llm.words import WHITE_SPACE, Words, hash_shingles
from gridgauge.operators.joins import splittable_join

# Probability that the signature check rejects a pair exactly at the similarity threshold.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-7
# Per-document overhead added to the shingle count, so that tiles of short texts stay small.
_ROW_WEIGHT = 500
# Maximum number of ids to broadcast when fetching texts. Broadcasting avoids a corpus shuffle.
_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Documents match if their shingle sets have a Jaccard similarity of at least ``percent`` percent.
    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**band_rows)**bands``: by
    default 3 in a million at 0.8, and 7 in a billion at 0.85. Reduce ``band_rows`` for lower
    thresholds.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    tile_shingles: int = 100_000

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingle hashes of each text."""
        values, bounds = hash_shingles(
            Words.of(texts, WHITE_SPACE).hashes(), self.shingle_words
        )
        return Ragged(values.view(np.int64), bounds).tally()[0]

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return each set's minimum under each hash ``a * x + b`` modulo 2**32, with odd ``a``."""
        num_hashes = self.bands * self.band_rows
        non_empty = np.flatnonzero(sets.sizes)
        coeffs = mix64(np.arange(1, 2 * num_hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        keys = sets.values.astype(np.uint32)
        starts = sets.bounds[non_empty]
        minima = np.zeros((num_hashes, len(sets.sizes)), np.uint32)
        hashed = np.empty_like(keys)
        for row, factor, offset in zip(
            minima, coeffs[:num_hashes] | 1, coeffs[num_hashes:]
        ):
            np.add(np.multiply(keys, factor, out=hashed), offset, out=hashed)
            row[non_empty] = np.minimum.reduceat(hashed, starts)
        return np.ascontiguousarray(minima.T)

    def band_keys(self, sets: Ragged) -> np.ndarray:
        """Return a 64-bit bucket key for each band of each set's signature."""
        signatures = self.signatures(sets)
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, row :: self.band_rows])
        return keys.view(np.int64)

    def least_agreement(self) -> int:
        """Return how many signature values must match before two sets are compared exactly."""
        n = self.bands * self.band_rows
        threshold = self.percent / 100
        probabilities = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n)
        )
        return sum(
            tail <= _SIGNATURE_FALSE_NEGATIVE_RATE for tail in accumulate(probabilities)
        )


def find_duplicate_groups(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    counts as a single shingle. Null or blank texts match nothing. Rows that share an id form one
    node with the edges of all their texts. Rows with a null id get a null component.
    """
    documents = select_id_and_text(documents)
    with scratch_tables(documents.sparkSession) as materialize:
        sketches = materialize(_compute_sketches(documents, config))
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        by_shingle_set = eligible.groupBy("digest", "n_shingles", "buckets")
        representatives = materialize(by_shingle_set.agg(F.min("doc_id").alias("node")))
        known_edges = _build_shared_id_edges(eligible, representatives)
        roots = _find_component_roots(
            documents, representatives, known_edges, config, materialize
        )

        components = _with_root(representatives.select("digest", "node"), roots).drop(
            "node"
        )
        assigned = splittable_join(
            sketches.select("doc_id", "n_shingles", "digest"),
            components,
            ["digest"],
            "left",
        )
        component_id = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
        return store(
            assigned.select("doc_id", "n_shingles", component_id.alias("component_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_duplicate_groups`` group, with all columns.

    If several rows share that id, the one whose text sorts last is kept. Null ids are always kept.
    """
    groups = (
        find_duplicate_groups(documents, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    is_kept = (F.min("component_id") == col("doc_id")).alias("kept")
    id_stats = groups.agg(is_kept, count("*").alias("rows"))
    duplicate_ids = store(id_stats.filter("NOT kept OR rows > 1"))
    unique_rows = documents.join(duplicate_ids.select("doc_id"), "doc_id", "left_anti")

    shared_id_rows = documents.join(
        store(duplicate_ids.filter("kept").select("doc_id")), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy(desc("row.text"))
    )
    ranked = shared_id_rows.select(struct("*").alias("row")).withColumn(
        "place", row_number
    )
    return unique_rows.union(ranked.filter("place = 1").select("row.*"))


def _compute_sketches(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest and LSH buckets."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = config.sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(sets.row(i)) for i in range(len(batch))
                    ],
                    "buckets": Ragged.of_matrix(config.band_keys(sets)).to_lists(),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return documents.mapInArrow(sketch_batches, schema)


def _fetch_texts_with_signatures(
    documents: DataFrame,
    members: DataFrame,
    config: MinHashConfig,
    materialize: Materializer,
) -> DataFrame:
    """Fetch each member node's ``text`` and add a ``signature`` of one byte per MinHash value."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        minima = config.signatures(config.sets(texts))
        return Ragged.of_matrix(minima.astype(np.uint8)).to_binary()

    nodes = materialize(members.select("node").distinct())
    nodes = broadcast(nodes) if nodes.count() <= _BROADCAST_IDS else nodes.hint("merge")
    texts = splittable_join(
        documents.toDF("node", "text"), nodes, ["node"], "semi"
    ).distinct()
    return texts.withColumn(
        "signature", make_text_udf(compute_signatures, "binary")("text")
    )


def _build_shared_id_edges(
    sketches: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Build edges from each id with several distinct texts to those texts' representatives."""
    pairs = sketches.select("doc_id", "digest").distinct()
    counted = pairs.withColumn("texts", count("*").over(Window.partitionBy("doc_id")))
    edges = counted.filter("texts > 1").join(
        representatives.select("digest", "node"), "digest"
    )
    return edges.select(col("doc_id").alias("a"), col("node").alias("b"))


def _find_component_roots(
    documents: DataFrame,
    representatives: DataFrame,
    known_edges: DataFrame,
    config: MinHashConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``root`` of each representative ``node``, except each component's smallest."""
    members = materialize(_find_candidate_buckets(representatives, materialize))
    texts = materialize(
        _fetch_texts_with_signatures(documents, members, config, materialize)
    )

    def find_edges(groups: DataFrame, tile_weight: int) -> DataFrame:
        tiles = splittable_join(
            replicate_to_tiles(groups, tile_weight), texts, ["node"]
        )
        candidates = tiles.select(*TILE_KEYS, "is_probe", "root", "signature", "text")
        return _verify_candidate_pairs(candidates, config)

    by_leader = members.withColumn("group", explode("leaders"))
    by_leader = by_leader.selectExpr(
        "group", "node", "weight", "node AS root", "node = group AS probes"
    )
    # With a single probe per group, smaller tiles don't increase replication.
    leader_edges = find_edges(
        materialize(by_leader.distinct()), config.tile_shingles // 16
    )
    initial_roots = find_connected_components(
        leader_edges.union(known_edges), materialize
    )

    non_leaders = materialize(
        _with_root(members.filter("NOT array_contains(leaders, node)"), initial_roots)
    )
    groups = _split_oversized_groups(
        materialize(_find_unresolved_groups(non_leaders)), texts, config, materialize
    )
    merged_roots = find_connected_components(
        find_edges(groups, config.tile_shingles), materialize
    )
    remapped = _with_root(initial_roots.toDF("original", "node"), merged_roots).select(
        "original", "root"
    )
    return merged_roots.union(remapped)


def _find_candidate_buckets(
    representatives: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the members of every multi-member bucket, each with the bucket's ``leaders``.

    One leader has the most collisions across its buckets, as the source of edited copies would. The
    other has the smallest set, making it the most similar to documents that share only a passage.
    """
    weight = (col("n_shingles") + _ROW_WEIGHT).alias("weight")
    banded = representatives.select("node", weight, explode("buckets").alias("bucket"))
    bucket_sizes = banded.groupBy("bucket").count()
    collisions = splittable_join(banded, bucket_sizes.filter("count > 1"), ["bucket"])
    members = materialize(
        collisions.withColumn(
            "solitude", -F.sum("count").over(Window.partitionBy("node"))
        )
    )
    sort_keys = [("solitude", "weight", "node"), ("weight", "solitude", "node")]
    leader_ids = array_distinct(
        array(*(F.min(struct(*key))["node"] for key in sort_keys))
    )
    leaders = members.groupBy("bucket").agg(leader_ids.alias("leaders"))
    return splittable_join(
        members.select("bucket", "node", "weight"), leaders, ["bucket"]
    )


def _split_oversized_groups(
    groups: DataFrame,
    texts: DataFrame,
    config: MinHashConfig,
    materialize: Materializer,
) -> DataFrame:
    """Split each group whose probes exceed one tile into smaller groups, preserving all edges."""
    loads = groups.filter("probes").groupBy("group").agg(F.sum("weight").alias("load"))
    oversized = materialize(
        loads.filter(col("load") > config.tile_shingles).select("group")
    )
    if oversized.isEmpty():
        return groups
    members = materialize(
        groups.join(oversized, "group", "semi")
        .select("node", "weight", "root")
        .distinct()
    )
    shingle_udf = make_text_udf(
        lambda batch: config.sets(batch).to_lists(), "array<long>"
    )
    sets = texts.join(members, "node", "semi").select(
        "node", shingle_udf("text").alias("shingles")
    )
    buckets = materialize(
        build_prefix_buckets(materialize(sets), config.percent, materialize).join(
            members, "node"
        )
    )
    return materialize(
        groups.join(oversized, "group", "anti").union(_find_unresolved_groups(buckets))
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = splittable_join(df, roots, ["node"], "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Find buckets that span several components, marking nodes outside the largest as probes.

    Buckets with the same largest component are merged, so its texts are shuffled once rather than
    once per band.
    """
    component_sizes = members.groupBy("bucket", "root").count()
    largest = max_by("root", struct("count", "root")).alias("group")
    buckets = component_sizes.groupBy("bucket").agg(
        largest, count("*").alias("components")
    )
    unresolved = splittable_join(members, buckets.filter("components > 1"), ["bucket"])
    groups = unresolved.selectExpr(
        "group", "node", "weight", "root", "root != group AS probes"
    )
    return groups.distinct()


def _verify_candidate_pairs(tiles: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return a minimal set of ``a``-``b`` edges connecting the roots of matching texts per tile."""
    min_agreement = config.least_agreement()

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        is_probe = tile["is_probe"].to_numpy()
        roots = tile["root"].to_numpy().copy()
        signatures = Ragged.of_binary(tile["signature"].combine_chunks()).values
        signatures = signatures.reshape(len(tile), -1)
        members = np.flatnonzero(~is_probe)
        sets = None
        edges = []
        for probe in np.flatnonzero(is_probe):
            unconnected = members[roots[members] != roots[probe]]
            agreement = (signatures[unconnected] == signatures[probe]).sum(
                axis=1, dtype=np.uint16
            )
            candidates = unconnected[agreement >= min_agreement]
            if len(candidates):
                sets = sets or _to_dense_ids(config.sets(tile["text"].combine_chunks()))
                matches = candidates[
                    _meets_jaccard_threshold(sets, probe, candidates, config.percent)
                ]
                matched_roots = np.unique(roots[matches])
                edges += [(roots[probe], root) for root in matched_roots]
                roots[np.isin(roots, matched_roots)] = roots[probe]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    return tiles.groupBy(*TILE_KEYS).applyInArrow(find_tile_edges, "a long, b long")


def _to_dense_ids(sets: Ragged) -> Ragged:
    """Dictionary-encode the shingle hashes as dense integer ids."""
    return Ragged(
        pa.array(sets.values).dictionary_encode().indices.to_numpy(), sets.bounds
    )


def _meets_jaccard_threshold(
    sets: Ragged, probe: int, candidates: np.ndarray, percent: int
) -> np.ndarray:
    probe_set = sets.row(probe)
    candidate_sets = sets.take(candidates)
    in_probe = np.zeros(len(sets.values), bool)
    in_probe[probe_set] = True
    overlap = candidate_sets.reduce(np.add, in_probe[candidate_sets.values])
    return (overlap > 0) & (
        100 * overlap >= percent * (len(probe_set) + candidate_sets.sizes - overlap)
    )
