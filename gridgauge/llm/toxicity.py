"""A toxicity classifier: a factorization machine over hashed words and word stems.

Pairwise interactions capture terms that are harmless individually but toxic in combination, such
as an insult next to the name of a group. A linear model over single terms cannot express this.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, log, when, xxhash64, zeroifnull

from gridgauge.llm.arrays import (
    Ragged,
    chunks,
    concat_ranges,
    sizes_to_offsets,
    make_text_udf,
)
from gridgauge.llm.factorization import FactorizationMachine
from gridgauge.llm.tables import scratch_tables
from gridgauge.llm.training import sample_labelled_documents
from gridgauge.llm.words import NON_ALPHANUMERIC, Words, hash_shingles
from gridgauge.operators.ordering import top_n_per_group

TRAINING_ROWS = 20_000
MAX_VOCABULARY_SIZE = 2048

_STEM_BYTES = (4, 6)
_MAX_TERM_OCCURRENCES = 3
_COUNT_CHUNK_BYTES = 2 * 1024 * 1024
# Critical value of the G-test for independence of a term and the label, at p = 0.001.
_MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes, and a factorization machine using their indices as features."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = TRAINING_ROWS,
    max_terms: int = MAX_VOCABULARY_SIZE,
    rank: int = 4,
) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents; see ``sample_labelled_documents``.

    Spark counts every hashed term by label and selects the ``max_terms`` most informative, so at
    most ``max_rows * max_terms`` two-byte integers are collected to the driver. Examples are
    deduplicated by id and by text; otherwise every word of a duplicated text would appear
    significant. If there are no labels, every text scores 0.5.
    """
    sample = sample_labelled_documents(documents, labels, label, max_rows)
    with_dedup_key = sample.withColumn(
        "likeness", make_text_udf(_compute_dedup_keys, "long")("text")
    )
    deduped_by_id = top_n_per_group(
        with_dedup_key, ["doc_id"], ["likeness", xxhash64("text")], 1
    ).drop("place")
    with scratch_tables(documents.sparkSession) as materialize:
        examples = materialize(
            top_n_per_group(deduped_by_id, ["likeness", "label"], ["doc_id"], 1)
        )
        terms = _select_informative_terms(examples, max_terms)
        term_indices_udf = make_text_udf(
            lambda texts: _lookup_term_indices(texts, terms).to_binary(), "binary"
        )
        table = examples.select(
            "doc_id", "label", term_indices_udf("text").alias("terms")
        ).toArrow()
    table = table.sort_by("doc_id")
    features = Ragged.of_binary(
        table["terms"].combine_chunks(), np.min_scalar_type(len(terms))
    )
    machine = FactorizationMachine.fit(
        features, table["label"].to_numpy(), len(terms), rank
    )
    return ToxicityModel(terms, machine)


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Return the probability that a text is toxic. Null or empty texts use only the bias term."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.machine.predict(_lookup_term_indices(texts, model.terms)))

    return make_text_udf(score, "double")(text)


def _hash_terms(texts: pa.Array) -> Ragged:
    """Hash each text's distinct words and stems. Second and third occurrences are extra terms."""
    words = Words.of(texts, NON_ALPHANUMERIC)
    form_hashes = [
        form.hashes().values for form in (words, *map(words.stems, _STEM_BYTES))
    ]
    is_distinct_form = np.column_stack(
        [words.lengths > size for size in (0, *_STEM_BYTES)]
    )
    occurrences = Ragged(
        np.column_stack(form_hashes).ravel().view(np.int64),
        words.bounds * len(form_hashes),
    )
    distinct_terms, counts = occurrences.where(is_distinct_form.ravel()).tally()
    counts = np.minimum(counts, _MAX_TERM_OCCURRENCES)
    return Ragged(
        concat_ranges(distinct_terms.values, counts),
        sizes_to_offsets(counts)[distinct_terms.bounds],
    )


def _lookup_term_indices(texts: pa.Array, terms: np.ndarray) -> Ragged:
    """Return the indices into ``terms`` of the terms present in each text."""
    term_hashes = _hash_terms(texts)
    indices = pc.index_in(term_hashes.values, pa.array(terms)).fill_null(-1).to_numpy()
    return Ragged(
        indices.astype(np.min_scalar_type(len(terms))), term_hashes.bounds
    ).where(indices >= 0)


def _compute_dedup_keys(texts: pa.Array) -> pa.Array:
    """Combine min and max shingle hashes into a key shared by exact and most near duplicates."""
    shingles = hash_shingles(Words.of(texts, NON_ALPHANUMERIC).hashes(), 5)
    signed_hashes = shingles.values.view(np.int64)
    return pa.array(
        shingles.reduce(np.minimum, signed_hashes)
        + 2 * shingles.reduce(np.maximum, signed_hashes)
    )


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the hashed terms most strongly associated with the label, using the G-test."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"], _COUNT_CHUNK_BYTES):
                term_hashes = _hash_terms(batch["text"][rows])
                labels = batch["label"][rows].to_numpy()[term_hashes.owners]
                occurrences = pa.table({"term": term_hashes.values, "label": labels})
                by_term = occurrences.group_by("term", use_threads=False)
                totals = by_term.aggregate([("label", "count"), ("label", "sum")])
                yield from totals.rename_columns(["term", "rows", "toxic"]).to_batches()

    def log_likelihood(toxic_count: Column, row_count: Column) -> Column:
        """Return the log-likelihood of a group's labels under its observed toxicity rate."""
        class_counts = (toxic_count, row_count - toxic_count)
        return sum(
            when(n > 1e-9, n * log(n / row_count)).otherwise(0) for n in class_counts
        )

    overall_counts = examples.agg(count("*"), zeroifnull(F.sum("label"))).first()
    total_rows, total_toxic = map(lit, overall_counts)
    schema = "term long, rows long, toxic double"
    partial_counts = examples.select("text", "label").mapInArrow(count_terms, schema)
    row_count = F.sum("rows")
    toxic_count = F.sum("toxic")
    split_log_likelihood = log_likelihood(toxic_count, row_count) + log_likelihood(
        total_toxic - toxic_count, total_rows - row_count
    )
    g_statistics = partial_counts.groupBy("term").agg(
        (2 * (split_log_likelihood - log_likelihood(total_toxic, total_rows))).alias(
            "evidence"
        )
    )
    significant_terms = g_statistics.filter(col("evidence") >= _MIN_G_STATISTIC)
    top_terms = significant_terms.orderBy(desc("evidence"), "term").limit(max_terms)
    return np.array([row.term for row in top_terms.collect()], np.int64)
