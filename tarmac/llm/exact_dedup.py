"""Exact deduplication behind a Bloom filter of repeated hashes.

Nearly every text of a corpus is unique, so shuffling all rows to find the few that
repeat moves almost everything for nothing. Two passes avoid that:

1. Every text sets one bit of a Bloom filter of :data:`SPREAD_BITS` bits, so many that it
   is kept as a table of the bits that are set, spread over the cluster. Bits that are set
   twice or more are the possibly repeated hashes.
2. Those go into a second, small filter, in which every text is looked up. A text that
   misses it is unique and passes straight through. Only the others are shuffled and
   compared exactly.

Both filters have false positives and no false negatives, so they decide how many rows are
shuffled and never what the result is. The second one grows with the number of repeated
hashes, not of rows, up to ``MAX_FILTER_BITS / 8`` bytes (1 GB), which bounds the broadcast.
With a billion different texts that repeat, a twentieth of the unique rows still hit it by
chance.

All of it is built from DataFrame functions. The first pass shuffles eight bytes for each
row, counted within tasks before; texts stay where they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import materialise, text_or_empty

#: Bits of the filter that is spread over the cluster.
SPREAD_BITS = 1 << 44
#: Bits that each repeated hash sets in the filter that is broadcast, and has there.
HASHES = 2
BITS_PER_HASH = 32
MIN_FILTER_BITS = 1 << 20
MAX_FILTER_BITS = 1 << 33
#: Bits of one bitmap that ``bitmap_construct_agg`` builds.
BITMAP_BITS = 32768


def filter_bits(hashes: int) -> int:
    """The size of a filter of so many repeated hashes."""
    bits = MIN_FILTER_BITS
    while bits < MAX_FILTER_BITS and bits < hashes * BITS_PER_HASH:
        bits *= 2
    return bits


def spread_bit(text: Column) -> Column:
    """The bit that a text sets in the filter spread over the cluster."""
    return F.pmod(F.xxhash64(text), F.lit(SPREAD_BITS))


def _positions(text_hash: str, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.col(text_hash), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def repeated_hash_filter(repeated: DataFrame, text_hash: str, bits: int) -> DataFrame:
    """The Bloom filter of the hashes in ``repeated`` as rows ``(_bucket, _bitmap)``.

    Row ``b`` holds bits ``b * BITMAP_BITS`` onwards; buckets without a bit are absent.
    """
    positions = repeated.select(F.explode(F.array(*_positions(text_hash, bits))).alias("_position"))
    return positions.groupBy(
        F.floor(F.col("_position") / BITMAP_BITS).alias("_bucket")
    ).agg(F.bitmap_construct_agg(F.col("_position") % BITMAP_BITS).alias("_bitmap"))


def _is_set(bitmap: Column, position: Column) -> Column:
    bit = position % BITMAP_BITS
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.coalesce(F.getbit(byte.cast("long"), (bit % 8).cast("int")) == 1, F.lit(False))


def flag_possible_repeats(df: DataFrame, hashes: DataFrame, text_hash: str) -> DataFrame:
    """``df`` with a column ``_repeats``: false only where its hash is unique.

    ``hashes`` is a table that holds the ``text_hash`` column of every row of ``df``.
    """
    repeated = hashes.groupBy(text_hash).count().where("count > 1").select(text_hash)
    repeated = materialise(repeated, "repeated_hashes")
    bits = filter_bits(repeated.count())
    seen = materialise(repeated_hash_filter(repeated, text_hash, bits), "repeated_hash_filter")
    columns, hits = df.columns, []
    for i, position in enumerate(_positions(text_hash, bits)):
        part = seen.select(
            F.col("_bucket").alias(f"_bucket{i}"), F.col("_bitmap").alias(f"_bitmap{i}")
        )
        df = df.withColumn(f"_position{i}", position)
        bucket = F.floor(F.col(f"_position{i}") / BITMAP_BITS)
        df = df.join(F.broadcast(part), bucket == F.col(f"_bucket{i}"), "left")
        hits.append(_is_set(F.col(f"_bitmap{i}"), F.col(f"_position{i}")))
    return df.select(*columns, reduce(Column.__and__, hits).alias("_repeats"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each document, the one of its equal texts that stays.

    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256``. Texts are equal when identical; NULL counts as the empty text. The
    greatest ``doc_id`` of equal texts stays. A NULL ``doc_id`` stays only in a group
    without any other. Rows that repeat a ``doc_id`` with its text are all marked kept;
    :func:`drop_exact_duplicates` leaves a single one. Other columns are ignored.
    """
    digest = F.sha2(text_or_empty(), 256)
    digests = docs.select("doc_id", digest.alias("text_sha256"))
    digests = materialise(digests.withColumn("_hash", spread_bit(F.col("text_sha256"))), "text_digests")
    flagged = flag_possible_repeats(digests, digests, "_hash")
    once = flagged.where(~F.col("_repeats")).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    possible = flagged.where("_repeats").select("doc_id", "text_sha256")
    # Written, so that both sides of the join are plain exchanges, of which Spark can
    # split the partition that holds a text with very many copies.
    groups = materialise(
        possible.groupBy("text_sha256").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        ),
        "equal_texts",
    )
    grouped = possible.join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
    return once.unionByName(grouped)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the greatest ``doc_id``.

    Rows with unique texts aren't shuffled. Copies are reduced within each task before
    they are, so a text of which there are very many doesn't overload one. Among rows that
    share text and ``doc_id`` the one whose columns, written as JSON, have the greatest hash
    stays. NULL counts as the empty text, and a row without a ``doc_id`` stays only if no
    copy has one. All columns are kept, whatever their names and types.
    """
    text_hash = spread_bit(text_or_empty(docs["text"]))
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"), text_hash.alias("_hash"))
    hashes = materialise(packed.select("_hash"), "text_hashes")
    flagged = flag_possible_repeats(packed, hashes, "_hash")
    digest = F.sha2(text_or_empty(F.col("_row.text")), 256)
    order = F.struct(F.col("_row.doc_id"), F.xxhash64(F.to_json("_row")))
    survivors = (
        flagged.where("_repeats").groupBy(digest.alias("_digest")).agg(F.max_by("_row", order).alias("_row"))
    )
    return flagged.where(~F.col("_repeats")).select("_row.*").unionByName(survivors.select("_row.*"))
