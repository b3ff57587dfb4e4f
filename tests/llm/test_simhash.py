import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from gridgauge.llm.simhash import (
    find_similar_pairs,
    simhash,
    build_table_masks,
    with_neighbour_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    generate_text,
    apply_random_edits,
)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_hamming_distance_increases_with_edit_count(documents):
    texts = [generate_text(n, 600) for n in range(30)]
    variants = [
        texts,
        [text.replace(" ", " \n").replace("a", "A") for text in texts],
        [apply_random_edits(text, 0, 2) for text in texts],
        [apply_random_edits(text, 0, 100) for text in texts],
        texts[1:] + texts[:1],
    ]
    rows = (
        documents([*sum(variants, []), *EDGE_CASE_TEXTS])
        .select("doc_id", simhash("text"))
        .collect()
    )
    hashes = [value for _, value in sorted(rows)]
    _, reformatted, minor_edit, major_edit, unrelated = (
        np.mean([distance(hashes[n], hashes[30 * variant + n]) for n in range(30)])
        for variant in range(5)
    )
    assert (
        reformatted == 0
        and 1 < minor_edit < 5
        and 10 < major_edit < 22
        and 29 < unrelated < 35
    )
    assert (
        hashes[150:153] == [0, 0, 0]
        and len(set(hashes[152:])) == len(EDGE_CASE_TEXTS) - 2
    )


def test_any_three_bit_flips_leave_at_least_one_table_key_unchanged():
    masks = build_table_masks(3)
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize("radius", [0, 3])
def test_similarity_search_matches_brute_force(spark, radius, like_a_cluster):
    rng = random.Random(radius)
    centres = [0, *(rng.getrandbits(64) for _ in range(4))]
    flips = [rng.sample([0, 1, 9, 20, 21, 33, 45, 50, 63], n % 5) for n in range(500)]
    hashes = [
        (rng.choice(centres) ^ sum(1 << bit for bit in bits)) - 2**63 for bits in flips
    ]
    df = spark.createDataFrame(
        [(value,) for value in [*hashes, None]], "fingerprint long"
    )
    df = df.withColumns({"n_neighbours": lit("extra"), "copies": lit("extra")})

    pairs = [(a, b, distance(a, b)) for a, b in combinations(sorted(set(hashes)), 2)]
    actual = find_similar_pairs(df, radius, tile_rows=10).collect()
    assert sorted_rows(actual) == sorted_rows(
        pair for pair in pairs if pair[2] <= radius
    )

    counts = [
        (a, "extra", sum(distance(a, b) <= radius for b in hashes) - 1) for a in hashes
    ]
    actual = with_neighbour_counts(df, radius, tile_rows=10).collect()
    assert sorted_rows(actual) == sorted_rows([*counts, (None, "extra", None)])


def test_permuted_tables_are_not_broadcast(spark, capsys):
    pairs_df = find_similar_pairs(
        spark.range(1000).select(xxhash64("id").alias("fingerprint"))
    )
    pairs_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_handles_empty_input(documents):
    fingerprints_df = documents([]).select(simhash("text").alias("fingerprint"))
    assert with_neighbour_counts(fingerprints_df).collect() == []
