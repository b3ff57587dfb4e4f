"""Validate queries on the sample tables against Python reference results and held-out labels."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gridgauge.llm import pii, queries, secrets
from tests.llm import test_personal_data, test_secrets
from tests.llm.corpus import sorted_rows
from tests.llm.test_minhash import exact_groups
from tests.llm.test_packing import sequence_sizes
from tests.llm.test_winnowing import exact_overlap


@pytest.fixture
def table(sample_dir):
    def read_rows(name, *columns):
        rows = pq.read_table(
            f"{sample_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
        return sorted(tuple(row.values()) for row in rows)

    return read_rows


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("query", "kinds", "rule_spans"),
    [
        (queries.secret_scan, secrets.RULE_KINDS, test_secrets.rule_spans),
        (queries.personal_data, pii.RULE_KINDS, test_personal_data.rule_spans),
    ],
)
def test_span_reports_match_reference_without_python_udfs(
    spark, sample_dir, table, query, kinds, rule_spans
):
    result_df = query(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    texts = table("documents", "doc_id", "text")
    for row, (doc_id, text) in zip(sorted(result_df.collect()), texts, strict=True):
        entries = [":".join(map(str, span)) for span in rule_spans(text)]
        counts = [sum(entry.startswith(kind) for entry in entries) for kind in kinds]
        assert row[:-1] == (doc_id, *counts, digest(entries))
        assert set(entries) <= set(row.spans.split(","))


def test_token_file_index(spark, sample_dir, table, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = []
    start = 0
    for doc_id, text in table("documents", "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(queries.token_file_index(spark, sample_dir).collect()) == expected


def test_packed_sequences(spark, sample_dir, table, word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = []
    for doc_id, text in table("documents", "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        chunks = [ids[start : start + 2048] for start in range(0, len(ids), 2048)]
        expected += [
            (doc_id, n, 2048 * n, len(c), checksum(c)) for n, c in enumerate(chunks)
        ]
    rows = queries.packed_sequences(spark, sample_dir).collect()
    sizes = sequence_sizes(rows)
    assert sorted(row[:5] for row in rows) == expected
    assert max(sizes) <= 2048 and len(sizes) <= sum(sizes) / 2048 + 2


def test_near_duplicates(spark, sample_dir, table):
    groups = exact_groups(table("documents", "doc_id", "text"), 4)
    actual = queries.near_duplicates(spark, sample_dir).collect()
    assert sorted(actual) == [(*row, row[0] == row[2]) for row in groups]


def test_benchmark_contamination(spark, sample_dir, table):
    overlap = exact_overlap(
        table("documents", "doc_id", "text"), table("benchmark", "item_id", "text")
    )
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, word_count, len(hits), len(item_ids), digest(item_ids), bool(hits))
        for doc_id, word_count, hits, item_ids in overlap
    )


def test_page_texts(spark, sample_dir, table):
    expected = []
    for page_id, url, page in table("pages", "page_id", "url", "html"):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out", "accuracy"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.97),
        (queries.toxicity_scores, "toxic", 3, 1, 0.93),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, table, query, label, folds, held_out, accuracy
):
    labels = dict(table("labels", "doc_id", label))
    rows = query(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % folds == held_out)
        for (doc_id,) in table("documents", "doc_id")
    ]
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= accuracy
    )
