"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and the benchmark. All stages but the last preserve their input columns, including any
extra ones, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from gridgauge.llm import minhash, packing, pii, quality, winnowing
from gridgauge.llm.queries import QUALITY_THRESHOLD, quality_model
from gridgauge.llm.tables import read_corpus, read_table, scratch_tables, store
from gridgauge.llm.tokenizing import resolve_tokenizer_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Rows are scored independently, with null text as empty."""
    score = quality.quality_score(quality_model(spark, sf_dir), "text")
    return docs.filter(score >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row per cluster (lowest id).

    Rows with null or empty text, or without an id, are never treated as duplicates.
    """
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item. Null texts are kept."""
    return winnowing.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update ``n_chars``, keeping every row. Null texts stay null."""
    n_chars = coalesce(length("text").cast("long"), "n_chars")
    return pii.mask_pii(docs).withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and position in a 2,048-token sequence.

    Every row is packed, including duplicates. Null or empty text yields only the end token.
    """
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=0
    )
    return packing.pack(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    The final output goes to ``output_dir`` (must be new), or by default under ``spark.checkpoint.dir``.
    """
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(last_stage(spark, docs, sf_dir), output_dir)
