"""The corpus operators applied to whole tables of a folder.

Every function takes a session and the folder that holds ``documents.parquet`` (and
``labels.parquet`` for the classifiers) and returns one row per document, or per piece.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import clustering, exact_dedup, language_model, mixing, packing, quality, secret_scan, simhash, sketches, suffix_dedup, toxicity, wordpiece
from tarmac.llm.common import documents, labels, materialise
from tarmac.llm.training import held_out, labelled_sample


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to; fingerprints in hex."""
    groups = simhash.near_duplicate_groups(documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.duplicate_groups(documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A place in a 4096-token training sequence for every piece of every document."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited text and to the next."""
    return sketches.edit_likeness(documents(spark, tables_dir)).select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        sketches.to_text(F.col("hashes")).alias("fingerprint"),
        sketches.to_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known shape, and where all of them are.

    Places are written ``kind:start:end`` and joined by commas.
    """
    found = secret_scan.scan_secrets(documents(spark, tables_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.GUESSED)
    return found.select(
        "doc_id",
        *map(of_kind, secret_scan.PATTERNS),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document an earlier one has, and the hash of what is left."""
    removed = F.zip_with("starts", "ends", lambda start, end: end - start)
    return suffix_dedup.remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        F.aggregate(removed, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        "kept_sha256",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the ids is never learned from."""
    docs, known = documents(spark, tables_dir), labels(spark, tables_dir)
    held = held_out(F.col("doc_id"), 5, 0)
    model = quality.fit_quality(labelled_sample(docs, known.where(~held), "quality"))
    return quality.score_quality(docs, model).select(
        "doc_id",
        held.alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def word_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return wordpiece.token_counts(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix_documents(documents(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the ids is never learned from."""
    docs, known = documents(spark, tables_dir), labels(spark, tables_dir)
    held = held_out(F.col("doc_id"), 4, 2)
    model = toxicity.fit_toxicity(docs, labelled_sample(docs, known.where(~held), "toxic"))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id",
        held.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight k-means clusters of the embeddings, with how tight each of them is."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    vectors = embeddings.select("vec_id", clustering.to_integers(F.col("embedding"), 64, 1024).alias("vector"))
    found, centroids = clustering.cluster_vectors(vectors, 8, 10, seed="3:")
    found = materialise(found, "vector_clusters")
    inertia = {row[0]: row[1] for row in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    of_cluster = [
        (number, inertia.get(number, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(centroids)
    ]
    schema = "_cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    named = F.broadcast(spark.createDataFrame(of_cluster, schema))
    return found.join(named, F.col("cluster") == F.col("_cluster")).drop("_cluster")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document; a fifth of the ids is never learned from."""
    docs = documents(spark, tables_dir)
    held = held_out(F.col("doc_id"), 5, 1)
    model = language_model.fit_language_model(docs.where(~held))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("word_log10").alias("base_score"),
        F.col("log10").alias("score"),
    )
