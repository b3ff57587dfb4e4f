"""Tests for the corpus pipeline. The email address and low-quality documents are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from gridgauge.llm.tables import read_table, store
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    apply_random_edits,
)

CLEAN_DOCS = {n: generate_text(n, 100 + n) for n in range(60)}
LOW_QUALITY_DOCS = {
    n: generate_text(n, n).replace(" ", " ### ") for n in range(100, 140)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: apply_random_edits(CLEAN_DOCS[2], 0, 1)}
CONTAMINATED_DOCS = {300: f"{generate_text(300, 100)} {generate_text('item', 12)}"}
PII_DOCS = {400: f"{generate_text(400, 100)} someone@example.com"}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
    )
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": text,
                "lang": "xx",
                "source": "test",
                "n_chars": len(text),
            }
            for n, text in texts.items()
        ],
        "labels": [
            {"doc_id": n, "quality": int(n in CLEAN_DOCS), "toxic": 0}
            for n in CLEAN_DOCS | LOW_QUALITY_DOCS
        ],
        "benchmark": [{"item_id": 0, "text": generate_text("item", 30)}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_packed_output_is_filtered_deduplicated_and_masked(
    spark, data_dir, word_tokenizer
):
    packed = corpus_pipeline.run(spark, data_dir).collect()
    expected = CLEAN_DOCS | {400: f"{generate_text(400, 100)} [EMAIL]"}
    tokenizer = Tokenizer.from_file(word_tokenizer)
    assert sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in packed
    ) == [
        (doc_id, tokenizer.encode(text).ids + [0]) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_cases_extra_columns_and_empty_input(spark, data_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    schema = read_table(spark, data_dir, "documents").schema
    pairs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, CLEAN_DOCS[4]),
        (50, CLEAN_DOCS[5]),
        (50, CLEAN_DOCS[5]),
    ]
    docs_df = spark.createDataFrame(
        [(*pair, None, None, None) for pair in pairs], schema
    )
    docs_df = store(
        docs_df.withColumns({column: lit("extra") for column in CLASHING_COLUMNS})
    )

    result_df = stage(spark, docs_df, data_dir)
    ids = [row.doc_id for row in result_df.collect()]
    assert (ids.count(None), ids.count(50)) == (
        1,
        1 if name == "minhash_near_dedup" else 2,
    )
    assert name == "quality_classifier" or set(ids) >= set(range(len(EDGE_CASE_TEXTS)))
    assert name == "best_fit_packing" or result_df.columns == docs_df.columns
    assert stage(spark, store(docs_df.limit(0)), data_dir).collect() == []
