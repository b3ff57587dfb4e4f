from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gridgauge.llm.bin_completion import (
    best_fit_decreasing,
    bin_count,
    solve_bin_packing,
    lower_bound,
)
from gridgauge.llm.packing import tokenize_and_chunk, pack
from tests.llm.corpus import EDGE_CASE_TEXTS, sorted_rows, generate_text


def optimal_bin_count(sizes, capacity):
    states = {()}
    for size in sizes:
        states = {
            tuple(sorted((*loads[:index], load + size, *loads[index + 1 :])))
            for loads in states
            for index, load in enumerate((*loads, 0))
            if load + size <= capacity
        }
    return min(map(len, states))


def assert_all_items_packed(plan, histogram, capacity):
    packed_counts = Counter()
    for pattern, num_bins in plan:
        assert num_bins > 0 and 0 < sum(pattern) <= capacity
        for size in pattern:
            packed_counts[size] += num_bins
    assert packed_counts == Counter(histogram)


def sequence_sizes(rows):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    return list(token_counts.values())


@given(st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=10))
@settings(deadline=None, max_examples=300)
def test_small_plans_are_optimal(sizes):
    plan = solve_bin_packing(Counter(sizes), 30)
    assert_all_items_packed(plan, Counter(sizes), 30)
    assert (
        lower_bound(Counter(sizes), 30)
        <= bin_count(plan)
        == optimal_bin_count(sizes, 30)
    )


@pytest.mark.parametrize("scale", [1, 10**9])
def test_solver_improves_on_best_fit_worst_case(scale):
    histogram = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert bin_count(best_fit_decreasing(histogram, 100)) == 11 * scale
    assert bin_count(solve_bin_packing(histogram, 100)) == 9 * scale


@pytest.mark.parametrize("steps", [0, 50, 5000])
def test_solver_packs_all_items_when_step_limit_is_reached(steps):
    histogram = Counter(np.random.default_rng(0).integers(40, 130, 5000).tolist())
    plan = solve_bin_packing(histogram, 256, steps)
    assert_all_items_packed(plan, histogram, 256)
    assert bin_count(plan) <= bin_count(best_fit_decreasing(histogram, 256))


def test_packing_preserves_all_tokens_and_is_near_optimal(
    documents, word_tokenizer, like_a_cluster
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(n, n % 40) for n in range(300)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(5, "a repeated row")] * 200]
    packed = pack(
        tokenize_and_chunk(documents(rows), word_tokenizer, 0, 64), 64
    ).collect()

    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected += [
            (doc_id, i // 64, i, ids[i : i + 64]) for i in range(0, len(ids), 64)
        ]
    actual = [
        (r.doc_id, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist())
        for r in packed
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert all(4 * row.length == len(row.ids) for row in packed)
    sizes = sequence_sizes(packed)
    assert (
        max(sizes) <= 64
        and len(sizes) <= lower_bound(Counter(r.length for r in packed), 64) + 1
    )


def test_preserves_extra_columns_and_rejects_oversized_chunks(documents):
    chunks_df = documents(["a", "b", "c"]).withColumns(
        {"length": lit(5), "piece": lit(0)}
    )
    packed = pack(chunks_df, 10).collect()
    assert sorted(sequence_sizes(packed)) == [5, 10]
    assert {(row.salt, row.number, row.row) for row in packed} == {("extra",) * 3}
    with pytest.raises(ValueError, match="3 pieces"):
        pack(chunks_df, 4)


def test_handles_empty_input(documents, word_tokenizer):
    assert pack(tokenize_and_chunk(documents([]), word_tokenizer, 0)).collect() == []
