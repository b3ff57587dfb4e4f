import random
import re
from collections import defaultdict

import numpy as np
import pytest

from gridgauge.llm.arrays import Ragged
from gridgauge.llm.winnowing import find_benchmark_overlap, drop_contaminated, winnow
from tests.llm.corpus import EDGE_CASE_TEXTS, sorted_rows, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def exact_overlap(rows, items):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for pos in range(max(len(words) - 9, min(len(words), 1))):
            ngram_index[words[pos : pos + 10]].add(item_id)
    widths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        windows = [
            (pos, pos + width)
            for width in widths
            for pos in range(len(words) - width + 1)
        ]
        matches = [
            (start, end) for start, end in windows if words[start:end] in ngram_index
        ]
        item_ids = {
            str(i)
            for start, end in matches
            for i in ngram_index[words[start:end]] - {None}
        }
        hit_positions = {position for span in matches for position in range(*span)}
        yield doc_id, len(words), sorted(hit_positions), sorted(item_ids)


def test_winnowing_selects_minimum_hash_per_window():
    hashes = Ragged.of_sizes(
        np.array([7, 4, 9, 8, 6, 6, 9, 1, 2, 5, 3, 4], np.uint64), [7, 2, 0, 3]
    )
    assert winnow(hashes, 3).tolist() == [1, 4, 5, 10]


@pytest.mark.parametrize("vocabulary", [["a", "B"], ["a", "b", "É", "é", "7"]])
def test_benchmark_overlap_matches_brute_force(
    spark, documents, vocabulary, like_a_cluster
):
    rng = random.Random(len(vocabulary))

    def make_text(word_count):
        return "".join(
            rng.choice(vocabulary) + rng.choice(" ,\n_") for _ in range(word_count)
        )

    item_texts = [
        *map(make_text, [5, 7, 9, 10, 11, 30, 30]),
        "a " * 15,
        generate_text(1, 40),
        "X",
        None,
        "?!",
    ]
    items = [
        *enumerate(item_texts, 5),
        (5, item_texts[0]),
        (None, generate_text(2, 12)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 300,
        generate_text(1, 9),
        generate_text(1, 10).upper(),
        generate_text(2, 12),
    ]
    texts += [
        make_text(n) + item_texts[n % 9][n % 4 * 2 :] + " " + make_text(n)
        for n in range(120)
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(1, 40)),
        (9, texts[9]),
        (9, generate_text(1, 25)),
    ]
    actual = find_benchmark_overlap(
        documents(rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    actual = actual.drop("text_hash").collect()
    assert sorted_rows(actual) == sorted_rows(exact_overlap(rows, items))


def test_only_contaminated_rows_are_dropped(spark, documents):
    contaminated_text = f"{generate_text(3, 20_000)} {generate_text(1, 10)}"
    docs_df = documents(
        [
            (1, contaminated_text),
            (None, contaminated_text),
            (1, "clean"),
            (2, None),
            (3, generate_text(1, 9)),
        ]
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(0, generate_text(1, 30))], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row[:2] for row in clean_df.collect()) == [
        (1, "clean"),
        (2, None),
        (3, generate_text(1, 9)),
    ]


def test_handles_empty_corpus_or_benchmark(spark, documents):
    items_df = spark.createDataFrame([(0, "two words")], ITEMS_SCHEMA)
    assert find_benchmark_overlap(documents([]), items_df).collect() == []
    [row] = find_benchmark_overlap(
        documents(["two words"]), items_df.limit(0)
    ).collect()
    assert (row.n_words, row.hit_words, row.item_ids) == (2, [], [])
