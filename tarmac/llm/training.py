"""Labelled rows for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classifiers are fitted on about so many labelled rows at most.
TRAINING_ROWS = 20_000


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of its ids that no model learns from."""
    return F.crc32(doc_id.cast("string")) % parts == part


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Texts with their label as ``(text, label)``, about ``max_rows`` at most.

    Rows are drawn by the hash of their id, so reruns draw the same ones. Rows with a NULL
    id or label are left out. The drawn labels are few by construction and are broadcast.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.select(F.col("doc_id").alias("_labelled"), F.col(label).cast("int").alias("label"))
    share = max_rows / max(max_rows, known.count())
    # Hashes are uniform over all 64-bit integers, so even a tiny share draws its rows.
    drawn = known.where(F.xxhash64("_labelled") <= int((1 << 63) * (2 * share - 1)) - (share == 1))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("_labelled")).select("text", "label")
