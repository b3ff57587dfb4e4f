import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from gridgauge.llm import tables
from gridgauge.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from gridgauge.llm.prefix_filter import build_prefix_buckets
from gridgauge.llm.stars import find_connected_components
from gridgauge.llm.tables import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    generate_text,
    apply_random_edits,
)


def connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def exact_groups(rows, shingle_words):
    def build_shingles(text):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_words + 1, 1))
        return {tuple(words[start : start + shingle_words]) for start in starts} - {()}

    shingle_sets = [build_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    edges = []
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (len(shingles) + len(shingle_sets[j]) - overlap):
                edges.append((rows[i][0], rows[j][0]))
        for shingle in shingles:
            inverted_index[shingle].append(i)
    roots = connected_components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), roots[doc_id])
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def test_duplicate_groups_match_exact_pairwise_comparison(documents, like_a_cluster):
    words = generate_text("sliding", 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("Two Words", "two\twords", "two words more"),
        *(
            " ".join(generate_text("edge", 103).split()[:size])
            for size in (103, 83, 66)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 9)),
        *(
            apply_random_edits(generate_text("family", 150), n, 1 + n % 7)
            for n in range(150)
        ),
        *(
            generate_text("passage", 60) + " " + generate_text(n, 4 + n % 25)
            for n in range(80)
        ),
        *[generate_text("copy", 50)] * 100,
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    rows += [rows[30], (900, generate_text("a", 20)), (901, generate_text("b", 20))]
    rows += [(902, generate_text("a", 20)), (902, generate_text("b", 20))]
    groups = find_duplicate_groups(
        documents(rows), MinHashConfig(shingle_words=4, tile_shingles=20_000)
    )
    assert sorted_rows(groups.collect()) == sorted_rows(exact_groups(rows, 4))


def test_prefix_filter_keeps_similar_pairs_and_prunes_boilerplate_matches(spark):
    rng = random.Random(2)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(150)]
    shingle_sets += [
        {*range(100, 170), *range(n * 1000, n * 1000 + 10)} for n in range(1, 100)
    ]
    df = spark.createDataFrame(
        enumerate(map(list, shingle_sets)), "node long, shingles array<long>"
    )
    buckets = defaultdict(set)
    for bucket, node in build_prefix_buckets(df, 80, store).collect():
        buckets[node].add(bucket)
    assert max(buckets) < 150
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        assert (
            5 * len(set_a & set_b) < 4 * len(set_a | set_b) or buckets[a] & buckets[b]
        )


def test_drop_near_duplicates_keeps_one_row_per_group(documents):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (2, apply_random_edits(text, 1, 1)),
        (7, text),
        (8, "twice"),
        (8, "twice"),
    ]
    rows += [(9, None), (10, None), (None, text)]
    df = documents(rows)
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.columns == df.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [2, 8, 9, 10, None]
    )


def test_empty_input_returns_no_groups(documents):
    assert find_duplicate_groups(documents([])).collect() == []


def test_finds_connected_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    components = find_connected_components(
        spark.createDataFrame([*edges, *edges[:5], (None, 1)], "a long, b long")
    )
    roots = connected_components({node for edge in edges for node in edge}, edges)
    assert sorted_rows(components.collect()) == sorted_rows(
        p for p in roots.items() if p[0] != p[1]
    )


@pytest.mark.parametrize(
    ("links", "steps"),
    [([(1, 2), (1, 3)], 0), ([(1, 2), (2, 3)], 1), ([(1, 3), (2, 3)], 1)],
    ids=["star", "chain", "fork"],
)
def test_connected_components_skips_no_op_iterations(spark, links, steps):
    materialized = []

    def store_and_record(df):
        materialized.append(store(df))
        return materialized[-1]

    components = find_connected_components(
        spark.createDataFrame(links, "a long, b long"), store_and_record
    )
    assert sorted(components.collect()) == [(2, 1), (3, 1)]
    assert len(materialized) == 1 + steps


def test_small_candidate_set_uses_broadcast_join(
    documents, like_a_cluster, monkeypatch, capsys
):
    def explain_then_store(df, folder=None):
        if "signature" in df.columns:
            df.explain()
        return store(df, folder)

    monkeypatch.setattr(tables, "store", explain_then_store)
    texts = [
        generate_text(0, 300),
        apply_random_edits(generate_text(0, 300), 0, 1),
        generate_text(1, 300),
    ]
    groups = find_duplicate_groups(documents(texts)).select("doc_id", "component_id")
    assert dict(groups.collect()) == {0: 0, 1: 0, 2: 2}
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["BroadcastHashJoin"]


def test_groups_are_unchanged_when_candidates_exceed_broadcast_limit(
    documents, monkeypatch
):
    monkeypatch.setattr("gridgauge.llm.minhash._BROADCAST_IDS", 1)
    texts = [
        generate_text(0, 300),
        apply_random_edits(generate_text(0, 300), 0, 1),
        generate_text(1, 300),
    ]
    groups = find_duplicate_groups(documents(texts)).select("doc_id", "component_id")
    assert dict(groups.collect()) == {0: 0, 1: 0, 2: 2}
