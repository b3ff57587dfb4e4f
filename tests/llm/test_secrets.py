"""Tests for secret detection. All credentials are synthetic."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from gridgauge.llm.secrets import (
    ALLOW_LIST,
    RULE_KINDS,
    find_secrets,
    max_window_entropy,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, sorted_rows, generate_text

RANDOM_KEY = "q7Zp2LmX9vRt4KcB8nWy3HdF6sJg1EaU"


def rule_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [(assignment_pattern, 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(RULE_KINDS, rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_high_entropy_strings(documents, texts, **options):
    rows = sorted(find_secrets(documents(texts), **options).collect())
    return [
        [texts[doc_id][start:end] for kind, start, end in spans if kind == "entropy"]
        for doc_id, spans in rows
    ]


def test_rules_match_reference_regexes(documents):
    rng = random.Random(1)
    parts = "token Secret API_KEY apikey passwd = : \" ' ſecret".split()
    parts += "AKIA 0123ABCD 00ff00ff00ff00ff x 😀".split()
    texts = ["".join(rng.choices([*parts, " ", "\n"], k=60)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghij",
        "f" * 31,
        "f" * 32,
        "é token=abcdefgh " * 5000,
    ]
    rows = sorted(find_secrets(documents(texts)).collect())
    actual = [
        [tuple(span) for span in row.spans if span.kind != "entropy"] for row in rows
    ]
    assert actual == [rule_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(RULE_KINDS)


def test_incremental_entropy_matches_brute_force(documents):
    def compute_entropy(window):
        return -sum(n / 12 * math.log2(n / 12) for n in Counter(window).values())

    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefgh"[: 1 + n % 8], k=10 + n)) for n in range(40)]
    rows = (
        documents(texts)
        .select("text", max_window_entropy(col("text"), "abcdefgh", 12))
        .collect()
    )
    for text, actual in rows:
        windows = [text[start : start + 12] for start in range(len(text) - 11)]
        assert actual == pytest.approx(
            max(map(compute_entropy, windows), default=None), abs=1e-8
        )


def test_entropy_detects_keys_not_matched_by_rules(documents):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(50)
    ]
    keys += [
        "9F3C7A1E5B8D2046C1A7E3F9",
        "A" * 985 + RANDOM_KEY + "A" * 300,
        RANDOM_KEY * 200_000,
    ]
    texts = [f"{generate_text(key, 50)} 😀 {key}." for key in keys]
    assert find_high_entropy_strings(documents, texts) == [[key] for key in keys]


def test_allow_list_suppresses_false_positives_but_not_rule_matches(documents):
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "/usr/share/doc/libqwerty-dev/changelog_2",
        "3f2b8c1e-9d4a-47e6-b05c-a1d8e7f69c23",
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "9081726354453627180912",
        generate_text(4, 2000),
    ]
    assert find_high_entropy_strings(documents, non_secrets) == [[]] * len(non_secrets)
    assert find_high_entropy_strings(documents, non_secrets[:1], allow_list=()) == [
        non_secrets[:1]
    ]
    [row] = find_secrets(
        documents([f"token={RANDOM_KEY}"]), [*ALLOW_LIST, "^q7Zp"]
    ).collect()
    assert [span.kind for span in row.spans] == ["assign"]


def test_handles_duplicate_rows_null_ids_and_empty_input(documents):
    rows = find_secrets(
        documents([(1, "f" * 32), (1, "f" * 32), (None, None)])
    ).collect()
    assert sorted_rows((row.doc_id, len(row.spans)) for row in rows) == [
        (1, 1),
        (1, 1),
        (None, 0),
    ]
    assert find_secrets(documents([])).collect() == []
