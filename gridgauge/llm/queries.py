"""Queries that run each operator on the full tables in a data directory with standard settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from gridgauge.llm import (
    minhash,
    packing,
    pii,
    quality,
    secrets,
    spans,
    tag_paths,
    token_files,
    toxicity,
    winnowing,
)
from gridgauge.llm.boosting import BoostedTrees
from gridgauge.llm.tables import read_corpus, read_table
from gridgauge.llm.tokenizing import resolve_tokenizer_path
from gridgauge.llm.training import assign_fold
from gridgauge.storage.workspace import new_scratch_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely secrets per document, with counts and a digest of the rule-based matches."""
    return _build_span_report(
        secrets.find_secrets(read_corpus(spark, data_dir)), secrets.RULE_KINDS
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document, with counts and a digest of the rule-based matches."""
    return _build_span_report(
        pii.find_pii(read_corpus(spark, data_dir)), pii.RULE_KINDS
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, token_dir, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    tokens_df = token_files.read_token_files(spark, token_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    documents = read_corpus(spark, data_dir)
    chunks_df = packing.tokenize_and_chunk(
        documents, resolve_tokenizer_path("word_bpe_49k.json"), end_id=0
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% four-word shingle similarity and flag the one to keep per group."""
    config = minhash.MinHashConfig(shingle_words=4)
    groups_df = minhash.find_duplicate_groups(read_corpus(spark, data_dir), config)
    return groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in ten-word benchmark overlaps, and the items they match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return winnowing.find_benchmark_overlap(
        read_corpus(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one third of them from training."""
    documents = read_corpus(spark, data_dir)
    is_held_out = assign_fold(3) == 1
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _build_score_report(
        documents,
        is_held_out,
        toxicity.toxicity_score(model, "text"),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out one fifth of them from training."""
    score = quality.quality_score(quality_model(spark, data_dir), "text")
    return _build_score_report(
        read_corpus(spark, data_dir), assign_fold(5) == 0, score, QUALITY_THRESHOLD
    )


def quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the model used by ``quality_scores``."""
    labels = read_table(spark, data_dir, "labels").filter(assign_fold(5) != 0)
    return quality.fit_quality(read_corpus(spark, data_dir), labels)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return tag_paths.extract_main_text(pages).withColumn(
        "n_chars", length("text").cast("long")
    )


def _build_span_report(spans_df: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    all_spans = col("spans")
    return spans_df.select(
        "doc_id",
        *(
            size(spans.filter_by_kind(all_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(
            spans.format_spans(spans.filter_by_kind(all_spans, *rule_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    )


def _build_score_report(
    documents: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
