"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from gridgauge.llm import weak_supervision
from gridgauge.llm.pii import RULE_KINDS, SpanClassifier, find_pii, mask_pii
from tests.llm.corpus import EDGE_CASE_TEXTS, sorted_rows, generate_text


def rule_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_card_number(value):
        weighted = [
            n * (1 + i % 2) for i, n in enumerate(reversed(extract_digits(value)))
        ]
        return (
            16 <= len(weighted) <= 19
            and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(RULE_KINDS, rules)
        for match in (
            re.finditer(pattern, text) if re.search(r"[@0-9]", text or "") else ()
        )
        if is_valid(match[0])
    ]


def test_rules_match_reference_regexes(documents):
    rng = random.Random(1)
    parts = "4111 1111 1 0 007. 255. 256. 12. . - + +4 ( ) @ a _ b.c 😀".split()
    texts = [
        "".join(rng.choices([*parts, " ", "1111 1111"], k=120)) for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "1.2.3.4.5.6.7.8",
        "é 10.0.0.1," * 3000,
    ]
    rows = sorted(find_pii(documents(texts)).collect())
    actual = [
        [tuple(span) for span in row.spans if span.kind in RULE_KINDS] for row in rows
    ]
    assert actual == [rule_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(RULE_KINDS)


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(documents):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "Aa " * 20_000,
        "x@" + "b." * 100_000,
    ]
    rows = sorted(find_pii(documents(texts)).collect())
    assert [list(map(tuple, row.spans)) for row in rows] == [
        [],
        [],
        [],
        [],
        [("email", 0, 200_001)],
    ]


def test_masks_rule_and_classifier_spans_and_preserves_other_text(documents):
    cases = {
        "😀 write to a.b@example.com﻿ or 10.0.0.1": "😀 write to [EMAIL]﻿ or [IP]",
        "4111111111111111@example.com!": "[CARD]!",
        "Call (555) 010-4477 today": "Call [TELEPHONE] today",
        "+1 (555) 010-4477 192.0.2.100": "[TELEPHONE] [IP]",
        "mail kim [at] example [dot] org now": "mail [MAILBOX] now",
        "Contact Maria Silva or Dr. Okonkwo.": "Contact [PERSON] or [PERSON].",
        "my name is Xolani Dlamini": "my name is [PERSON]",
        "ssn 123-45-6789, at 12 Elm Street": "ssn [IDENTITY], at [ADDRESS]",
        "mistyped 4111 1111 1111 1112": "mistyped [ACCOUNT]",
    }
    clean_texts = [
        "Licensed under the Apache License, Version 2.0.",
        "order 555-010-4477 left on 2024-05-17 for 1234567 units",
        "Northern Lights over logo@2x",
        generate_text(1, 3000),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents([*cases, *clean_texts])
    masked_df = mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    assert [row.text for row in sorted(masked_df.collect())] == [
        *cases.values(),
        *clean_texts,
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(documents):
    rows = find_pii(documents([(1, "1.2.3.4"), (1, "1.2.3.4"), (None, None)])).collect()
    assert sorted_rows((row.doc_id, len(row.spans)) for row in rows) == [
        (1, 1),
        (1, 1),
        (None, 0),
    ]
    assert find_pii(documents([])).collect() == []


def test_conflicting_labeling_function_gets_lower_estimated_accuracy(documents):
    texts = ["call about order +44 20 7946 0000", "call +44 20 7946 0001"] * 100
    accuracies = SpanClassifier.fit(documents(texts)).accuracies["telephone"]
    prior = weak_supervision.PRIOR_ACCURACY
    assert accuracies["product_context"] < prior < accuracies["usual_shape"]


def test_recovers_accuracies_and_informative_feature_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.75])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    features = np.column_stack([true_labels > 0, rng.random(20_000) < 0.5])
    rows, counts = np.unique(np.hstack([votes, features]), axis=0, return_counts=True)

    estimates = weak_supervision.estimate_accuracies(rows[:, :4], counts)
    assert estimates == pytest.approx(accuracies, abs=0.02)
    *_, signal_weight, noise_weight = weak_supervision.fit_classifier(
        rows[:, :4], rows[:, 4:], counts, estimates
    )
    assert signal_weight > 1 and abs(noise_weight) < 0.2
