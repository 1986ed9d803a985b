"""Document fingerprints: threshold-scaled sketches of shingle hashes.

A fingerprint holds every shingle hash of a text below a fixed fraction of the hash range.
Texts of any length are sampled at the same rate, so the share of one fingerprint found in
another estimates how much of a short text a long one contains, and fingerprints of texts
merge into that of all their shingles. Texts too short to have :data:`LEAST_HASHES` hashes
below the bound keep their least ones, up to that number. Two fingerprints are compared as
far as both are complete.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import materialise, text_or_empty

SHINGLE_WORDS = 5
#: Hashes are signed 64-bit integers; those below the bound are an eighth of them.
BOUND = -(1 << 63) + (1 << 61)
LEAST_HASHES = 16

#: Documents that are put in order together, and the most such groups, which bounds the
#: list of where they end.
GROUP_ROWS = 2000
MAX_GROUPS = 1 << 14
#: Group ends that are looked through at a time.
CHUNK = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sorted hashes of a text's fingerprint, never empty.

    Shingles are runs of ``shingle_words`` white-space separated words; a shorter text,
    also one without words, is one shingle. Equal texts have equal sketches.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h) - (shingle_words - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, shingle_words)))

    return _let(F.sort_array(F.array_distinct(_let(hashes, shingles))), _least)


def _least(hashes: Column) -> Column:
    """Of sorted hashes those that a sketch keeps."""
    below = F.size(F.filter(hashes, lambda x: x < BOUND))
    return F.slice(hashes, 1, F.greatest(below, F.lit(LEAST_HASHES)))


def merge(a: Column, b: Column) -> Column:
    """The sketch of all shingles of two texts, from their sketches."""
    return _let(F.sort_array(F.array_union(a, b)), _least)


def _compared(a: Column, b: Column, share: Callable[[Column, Column], Column]) -> Column:
    """``share`` of the hashes of two sketches up to where both are complete."""

    def reach(h: Column) -> Column:
        # A sketch of fewer hashes holds all that its text has.
        return F.when(F.size(h) < LEAST_HASHES, F.lit((1 << 63) - 1)).otherwise(F.greatest(F.lit(BOUND), F.element_at(h, -1)))

    def within(up_to: Column) -> Column:
        return share(F.filter(a, lambda x: x <= up_to), F.filter(b, lambda x: x <= up_to))

    return _let(F.least(reach(a), reach(b)), within)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common shingles among all of two texts, from 0 to 1.

    Exact for texts of fewer than :data:`LEAST_HASHES` shingles.
    """
    return _compared(a, b, lambda x, y: F.size(F.array_intersect(x, y)) / F.size(F.array_union(x, y)))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the shingles of text ``a`` that text ``b`` has, from 0 to 1.

    The texts can differ in length by any factor. NULL if ``a`` has no hash as far as both
    sketches are complete, which happens to short texts only.
    """
    return _compared(a, b, lambda x, y: F.try_divide(F.size(F.array_intersect(x, y)), F.size(x)))


def to_text(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash, in order."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def _order_key(doc_id: Column, text: Column) -> Column:
    """Text that sorts like ``doc_id``, NULL first, and rows that share one by a hash."""

    def digits(number: Column) -> Column:
        return F.lpad(F.hex(number.bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")

    return F.concat(F.when(doc_id.isNull(), "").otherwise(digits(doc_id)), F.lit("."), digits(F.xxhash64(text)))


def _group_ends(keys: DataFrame) -> list[str]:
    """The greatest key of each group, in order; groups have about :data:`GROUP_ROWS` rows."""
    groups = min(MAX_GROUPS, -(-keys.count() // GROUP_ROWS))
    dealt = keys.repartitionByRange(max(1, groups), "_key").groupBy(F.spark_partition_id())
    return sorted(row[1] for row in dealt.agg(F.max("_key")).collect())


def _group_of(key: Column, ends: list[str]) -> Column:
    """The number of group ends below a key, found in two steps."""
    chunks = [ends[i : i + CHUNK] for i in range(0, len(ends), CHUNK)]
    below = lambda listed: F.size(F.filter(listed, lambda end: end < key))
    chunk = below(F.lit([c[-1] for c in chunks]))
    return chunk * CHUNK + below(F.get(F.array(*map(F.lit, chunks)), chunk))


def with_next_document(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``hashes``, with the next document's as ``next``.

    The next document is the one with the next lower ``doc_id``; after the least comes the
    greatest again. A NULL ``doc_id`` is the least, and rows that share an id follow each
    other in an order that depends on their texts. Each text is shuffled once: documents are
    grouped by ranges of ids with equally many rows, and the first one of each group also
    goes to the group above, whose last document it follows.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    key = _order_key(F.col("doc_id"), F.col("text"))
    ends = _group_ends(materialise(rows.select(key.alias("_key")), "document_order")) or [""]
    rows = rows.withColumn("hashes", sketch(F.col("text"))).withColumn("_key", key)
    group = _group_of(F.col("_key"), ends)
    rows = rows.withColumn("_group", group).withColumn("_first", F.get(F.lit(ends), group) == F.col("_key"))
    above = (F.col("_group") + 1) % len(ends)
    places = F.array_compact(
        F.array(
            F.struct(F.col("_group").alias("group"), F.lit(False).alias("guest")),
            F.when(F.col("_first"), F.struct(above.alias("group"), F.lit(True).alias("guest"))),
        )
    )
    rows = rows.select("doc_id", "text", "hashes", "_key", F.explode(places).alias("_place"))
    order = Window.partitionBy("_place.group").orderBy("_place.guest", F.col("_key").desc())
    following = F.lead(F.struct("text", "hashes")).over(order)
    return rows.withColumn("next", following).where("NOT _place.guest").select("doc_id", "text", "hashes", "next")


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints hold up when the last third of each text is replaced.

    The last third of the characters gives way to the first as many (or all) of the next
    document. Returns one row per row of ``docs``: ``doc_id, n_chars, edited_text,
    hashes, edited_hashes, near_edited, near_next``, the last two being the likeness of
    the text's fingerprint to those of its edited form and of the next document. NULL texts
    are empty. Other columns are ignored.
    """
    third = F.floor(F.length("text") / 3).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), F.length("text") - third)
    edited = F.concat(kept, F.substring(F.col("next.text"), F.lit(1), third))
    rows = with_next_document(docs).withColumn("edited_text", edited)
    rows = rows.withColumn("edited_hashes", sketch(F.col("edited_text")))
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        "edited_text",
        "hashes",
        "edited_hashes",
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next.hashes")).alias("near_next"),
    )
