"""A language-agnostic quality classifier using boosted trees on document-level text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgauge.llm.arrays import Ragged, make_text_udf
from gridgauge.llm.boosting import BoostedTrees
from gridgauge.llm.training import sample_labelled_documents
from gridgauge.llm.words import LINE_ENDS, WHITE_SPACE, Words, hash_shingles

TRAINING_ROWS = 50_000

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": WHITE_SPACE,
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_CLASSES_BY_BYTE = np.array(
    [
        [byte in class_bytes for class_bytes in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = TRAINING_ROWS,
) -> BoostedTrees:
    """Train on at most ``max_rows`` labelled documents; see ``sample_labelled_documents``.

    Features are computed on the executors, so the text is never collected to the driver. Rows with
    the same id count as one training example. With no labels, the model scores every text 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return Ragged.of_matrix(_build_feature_matrix(texts)).to_lists()

    features_df = sample_labelled_documents(documents, labels, label, max_rows).select(
        "doc_id",
        "label",
        make_text_udf(extract_features, "array<double>")("text").alias("statistics"),
    )
    deduplicated_df = features_df.groupBy("doc_id", "label").agg(
        F.max("statistics").alias("statistics")
    )
    examples = deduplicated_df.toArrow().sort_by("doc_id")
    n_features = len(compute_text_statistics(pa.array([""])))
    feature_matrix = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    return BoostedTrees.fit(feature_matrix, examples["label"].to_numpy())


def quality_score(model: BoostedTrees, text: Column | str) -> Column:
    """Return the probability that the full text is high quality. Null is scored as empty text."""
    return make_text_udf(
        lambda texts: pa.array(model.predict(_build_feature_matrix(texts))), "double"
    )(text)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, composition and repetition features per text. A ratio of 0/0 is 0."""

    def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    text_bytes = Ragged.of_binary(texts)
    byte_counts = np.array(
        [np.bincount(text_bytes.row(i), minlength=256) for i in range(len(texts))]
    )
    class_ratios = safe_ratio((byte_counts @ _CLASSES_BY_BYTE).T, text_bytes.sizes)
    frequencies = safe_ratio(byte_counts.T, text_bytes.sizes)
    words = Words.of(texts, WHITE_SPACE)
    word_hashes = words.hashes()
    line_hashes = Words.of(texts, LINE_ENDS).hashes()

    statistics = {
        **{
            f"{name}_share": ratios for name, ratios in zip(_BYTE_CLASSES, class_ratios)
        },
        "byte_entropy": -(frequencies * np.log2(np.maximum(frequencies, 1e-300))).sum(
            axis=0
        ),
        "word_length": safe_ratio(
            word_hashes.reduce(np.add, words.lengths), word_hashes.sizes
        ),
        "longest_word": word_hashes.reduce(np.maximum, words.lengths),
        "single_byte_word_share": safe_ratio(
            word_hashes.reduce(np.add, words.lengths == 1), word_hashes.sizes
        ),
        "short_word_share": safe_ratio(
            word_hashes.reduce(np.add, words.lengths <= 3), word_hashes.sizes
        ),
        "words_per_line": safe_ratio(word_hashes.sizes, line_hashes.sizes),
    }
    for unit, hashes in {
        "word": word_hashes,
        "phrase": hash_shingles(word_hashes, 3),
        "line": line_hashes,
    }.items():
        distinct, counts = hashes.tally()
        max_repeats = distinct.reduce(np.maximum, counts - 1)
        statistics[f"repeated_{unit}_share"] = safe_ratio(
            hashes.sizes - distinct.sizes, hashes.sizes
        )
        statistics[f"top_{unit}_share"] = safe_ratio(max_repeats, hashes.sizes)
    return statistics | {
        "bytes": text_bytes.sizes,
        "words": word_hashes.sizes,
        "lines": line_hashes.sizes,
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))
