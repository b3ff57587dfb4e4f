"""Tests for the quality and toxicity classifiers. All low-quality and toxic text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gridgauge.llm.boosting import BoostedTrees
from gridgauge.llm.odds import sigmoid
from gridgauge.llm.quality import fit_quality, quality_score, compute_text_statistics
from gridgauge.llm.toxicity import fit_toxicity, toxicity_score
from gridgauge.llm.training import sample_labelled_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

CLASSIFIERS = [(fit_quality, quality_score), (fit_toxicity, toxicity_score)]


def make_labels_df(spark, pairs):
    return spark.createDataFrame(
        [(doc_id, label, label) for doc_id, label in pairs],
        "doc_id long, quality int, toxic int",
    )


def collect_scores(df, score, model):
    rows = df.select("doc_id", score(model, "text")).sort("doc_id").collect()
    return np.array([value for _, value in rows])


def test_boosted_trees_learn_xor_and_match_reference_traversal():
    rows = np.random.default_rng(0).random((3000, 5))
    labels = ((rows[:, 1] > 0.3) ^ (rows[:, 3] > 0.6)).astype(float)
    model = BoostedTrees.fit(rows[:2000], labels[:2000])
    assert np.mean((model.predict(rows[2000:]) > 0.5) == labels[2000:]) > 0.97

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(model.features, model.thresholds, model.leaves))
    margins = [
        model.base + sum(traverse_tree(row, *tree) for tree in trees)
        for row in rows[:50]
    ]
    assert model.predict(rows[:50]) == pytest.approx(sigmoid(np.array(margins)))


def test_computes_statistics_for_short_text():
    stats = {
        name: values[0]
        for name, values in compute_text_statistics(
            pa.array(["Ab ab #\nAb ab #\nend."])
        ).items()
    }
    assert (stats["bytes"], stats["words"], stats["lines"], stats["longest_word"]) == (
        20,
        7,
        3,
        4,
    )
    assert (stats["symbol_share"], stats["upper_case_share"]) == (0.1, 0.1)
    assert (stats["repeated_word_share"], stats["repeated_line_share"]) == (
        4 / 7,
        1 / 3,
    )


def test_quality_model_is_accurate_on_held_out_texts(spark, documents):
    corruptions = [
        lambda text: text.replace(" ", " | "),
        str.upper,
        lambda text: text[:12] * 40,
    ]
    is_clean = np.arange(600) % 4 > 0
    texts = [generate_text(n, 40 + n % 90) for n in range(600)]
    df = documents(
        [t if is_clean[n] else corruptions[n % 3](t) for n, t in enumerate(texts)]
    )
    model = fit_quality(
        df, make_labels_df(spark, enumerate(is_clean[:400].astype(int).tolist()))
    )
    assert (
        np.mean(
            (collect_scores(df, quality_score, model)[400:] >= 0.3) == is_clean[400:]
        )
        >= 0.98
    )


def test_latent_factors_learn_interaction_that_linear_model_cannot(spark, documents):
    rng = random.Random(0)
    pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(1500)]
    is_toxic = np.array([insult == group < 2 for insult, group in pairs])
    df = documents(
        [
            f"{['slimy', 'dusty', ''][insult]} {generate_text(n, 30)} {['elves', 'trolls', ''][group]}"
            for n, (insult, group) in enumerate(pairs)
        ]
    )
    labels = make_labels_df(spark, enumerate(is_toxic[:1000].astype(int).tolist()))

    def compute_accuracy(rank):
        scores = collect_scores(df, toxicity_score, fit_toxicity(df, labels, rank=rank))
        return np.mean((scores[1000:] >= 0.7) == is_toxic[1000:])

    assert compute_accuracy(rank=4) >= 0.99 and compute_accuracy(rank=0) < 0.92


def test_detects_toxic_word_at_end_of_long_text(spark, documents):
    texts = [generate_text(n, 30) + " nitwit" * (n % 5 == 0) for n in range(200)]
    df = documents(
        [
            *texts,
            generate_text("long", 50_000) + " NITWIT!",
            generate_text("long", 50_000),
        ]
    )
    model = fit_toxicity(
        df, make_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    )
    toxic_text_score, clean_text_score = collect_scores(df, toxicity_score, model)[-2:]
    assert toxic_text_score > 0.7 > clean_text_score


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_handles_edge_case_rows_and_labels(spark, documents, fit, score):
    df = documents(
        [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (3, "other"), (None, "no id")]
    )
    labels = make_labels_df(
        spark, [(0, 1), (1, 1), (3, 1), (3, 0), (4, None), (None, 0), (99, 0)]
    )
    scores = collect_scores(df, score, fit(df, labels))
    assert len(scores) == len(EDGE_CASE_TEXTS) + 3 and np.all(
        (scores > 0.5) & (scores < 1)
    )


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_handles_empty_training_set_and_empty_input(spark, documents, fit, score):
    model = fit(documents([]), make_labels_df(spark, []))
    assert collect_scores(documents(["text", None]), score, model).tolist() == [
        0.5,
        0.5,
    ]
    assert collect_scores(documents([]), score, model).tolist() == []


def test_training_sample_respects_size_limit(spark, documents):
    labels = make_labels_df(spark, [(n, n % 2) for n in range(50)])
    assert (
        sample_labelled_documents(documents(["text"] * 50), labels, "toxic", 20).count()
        == 20
    )
