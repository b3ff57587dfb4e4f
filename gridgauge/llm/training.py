"""Sample and split labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from gridgauge.llm.tables import select_id_and_text


def assign_fold(num_folds: int) -> Column:
    """Assign each ``doc_id`` a deterministic fold in ``[0, num_folds)`` for holdout splits."""
    return crc32(col("doc_id").cast("string")) % num_folds


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``sample_size`` ids, by lowest hash.

    Labels with a null id or value are dropped, and multiple labels for the same id are averaged.
    The limit bounds the size of the broadcast, which avoids shuffling the documents.
    """
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("double").alias("label")
    )
    mean_labels = (
        typed_labels.dropna().groupBy("doc_id").agg(avg("label").alias("label"))
    )
    sampled_labels = mean_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    return select_id_and_text(documents).join(broadcast(sampled_labels), "doc_id")
