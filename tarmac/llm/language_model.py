"""Scoring texts by a word-pair language model held in a log-frequency Bloom filter.

The model gives a word ``w`` after ``h`` the probability

    (count(h w) + PRIOR * p(w)) / (count(h) + PRIOR),
    p(w) = (count(w) + 0.5) / (tokens + 0.5 * (distinct words + 1)).

Counts of pairs are far too many to keep exactly. They are rounded down to one of
:data:`LEVELS`, and a pair of level ``n`` sets bits for ``(pair, 1)`` up to ``(pair, n)``
in a Bloom filter. A lookup probes level after level until one is missing, so frequent
pairs are hard to overrate and no pair's count is lost. Counts of single words stand beside
the filter as sorted hashes. So do the levels of the few frequent pairs, which make up much of
any text: all their levels are set, so a lookup need only probe for higher ones.

A token's share of the score needs counts of the pair it ends and of itself alone: every
word but the last is a history once, and the end of one text stands for the start of the
next. So the model is dealt into parts by word. Parts have a bounded size, and as many as
:data:`BLOCK_BYTES` allow are broadcast together. A corpus whose model is larger is scored
block by block, and the shares are added up: nothing is left out, whatever the size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import materialise, slices, text_or_empty
from tarmac.llm.word_hashes import mixed, word_hashes

#: Weight of the words' own frequencies against what was seen after a history.
PRIOR = 2000.0
#: Counts that pairs are rounded down to: all up to 4, then steps of a half or a third.
LEVELS = np.sort([1, *(2 << k for k in range(40)), *(3 << k for k in range(40))])
PROBES = 8
BITS_PER_ENTRY = 11.5
#: The least count of pairs whose levels stand beside the filter. They take a few hundredths of its size.
FREQUENT = 16
#: Characters of text whose tokens are dealt into one part of the model, about.
PART_CHARS = 16_000_000
#: The most of the model that is broadcast at a time.
BLOCK_BYTES = 192 << 20
#: Tokens that a task counts before it passes their counts on.
GATHERED = 2_000_000


def _lower(texts: list[str]) -> list[bytes]:
    return [t.encode().lower() for t in texts]


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before; the first follows the end of a text."""
    return mixed(np.roll(tokens, 1) * np.uint64(0xD6E8FEB86659FD93) ^ tokens)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[: len(keys)]
    return keys[first], np.add.reduceat(counts[order], first)


def _part(words: np.ndarray, bits: int) -> np.ndarray:
    """The part of the model that a word belongs to: the first ``bits`` bits of its hash."""
    return (words >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)


COUNTS = "part int, words binary, word_counts binary, pairs binary, pair_counts binary"


def _count_tokens(bits: int):
    """Counts of words and pairs within a task, dealt by the word's first ``bits`` bits."""

    def emit(tokens: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
        rows = []
        part = _part(tokens, bits)
        order = np.argsort(part, kind="stable")
        parts, starts = np.unique(part[order], return_index=True)
        for number, at in zip(parts.tolist(), np.split(order, starts[1:])):
            columns = []
            for keys in (tokens[at], pairs[at]):
                keys, counts = np.unique(keys, return_counts=True)
                columns += [keys.tobytes(), counts.astype(np.uint32).tobytes()]
            rows.append((number, *columns))
        types = [pa.int32(), *[pa.binary()] * 4]
        names = ["part", "words", "word_counts", "pairs", "pair_counts"]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, size = [], 0
        for batch in slices(batches):
            if batch.num_rows:
                tokens.append(word_hashes(_lower(batch.column(0).to_pylist()))[0])
                size += len(tokens[-1])
            if size > GATHERED:
                # Each slice ends with the end of a text, so slices can be joined.
                joined = np.concatenate(tokens)
                yield emit(joined, _pairs(joined))
                tokens, size = [], 0
        if size:
            joined = np.concatenate(tokens)
            yield emit(joined, _pairs(joined))

    return count


#: What lookups need of a part.
LOOKUPS = ["words", "word_counts", "frequent", "frequent_levels", "filter"]
MODEL = "part int, bits int, tokens long, distinct long, " + ", ".join(f"{c} binary" for c in LOOKUPS)


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LEVELS, counts, side="right")


def _positions(pairs: np.ndarray, level: np.ndarray, bits: np.uint64 | np.ndarray) -> Iterator[np.ndarray]:
    """The places of pairs of a level in filters of ``bits`` bits, which are below 2**32."""
    at = mixed(pairs + mixed(level.astype(np.uint64)))
    step = at >> np.uint64(32) | np.uint64(1)
    for _ in range(PROBES):
        yield (at & np.uint64(0xFFFFFFFF)) * bits >> np.uint64(32)
        at = at + step


def build_filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The log-frequency Bloom filter of pairs with their counts, as bytes."""
    level = _levels(counts)
    bits = 8 * (int(level.sum() * BITS_PER_ENTRY) // 8 + 8)
    is_set = np.zeros(bits, bool)
    for n in range(1, int(level.max(initial=0)) + 1):
        pairs, level = pairs[level >= n], level[level >= n]
        for at in _positions(pairs, np.array([n]), np.uint64(bits)):
            is_set[at] = True
    return np.packbits(is_set, bitorder="little")


def _build_part(bits: int, key: tuple, table: pa.Table) -> pa.Table:
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    words, word_counts = _summed(joined("words", np.uint64), joined("word_counts", np.uint32).astype(np.int64))
    pairs, pair_counts = _summed(joined("pairs", np.uint64), joined("pair_counts", np.uint32).astype(np.int64))
    frequent = pair_counts >= FREQUENT
    # A part's counts all take as many bytes as the greatest needs.
    word_counts_type = np.min_scalar_type(word_counts.max(initial=0))
    row = {
        "part": pa.array([key[0].as_py()], pa.int32()),
        "bits": pa.array([bits], pa.int32()),
        "tokens": [int(word_counts.sum())],
        "distinct": [len(words)],
        "words": pa.array([words.tobytes()], pa.binary()),
        "word_counts": pa.array([word_counts.astype(word_counts_type).tobytes()], pa.binary()),
        "frequent": pa.array([pairs[frequent].tobytes()], pa.binary()),
        "frequent_levels": pa.array([_levels(pair_counts[frequent]).astype(np.uint8).tobytes()], pa.binary()),
        "filter": pa.array([build_filter(pairs, pair_counts).tobytes()], pa.binary()),
    }
    return pa.table(row)


def fit_language_model(docs: DataFrame) -> DataFrame:
    """The model of all texts of ``docs``, written to the shared folder.

    ``A`` to ``Z`` are lower-cased. Each text's words are followed by an end, which counts
    as a token. NULL counts as the empty text. One row holds one part of the model; parts
    follow the hashes of words and grow in number with the corpus, not in size.
    """
    texts = docs.select(text_or_empty().alias("text"))
    chars = texts.agg(F.sum(F.length("text").cast("long") + 1)).first()[0] or 0
    bits = max(0, (int(chars) // PART_CHARS).bit_length())
    counts = texts.mapInArrow(_count_tokens(bits), COUNTS)
    return materialise(counts.groupBy("part").applyInArrow(lambda key, table: _build_part(bits, key, table), MODEL), "language_model")


def _block(parts: pa.Table, first: int) -> dict[str, np.ndarray]:
    """Neighbouring parts of a model from part ``first`` on, joined for lookups."""
    parts = parts.sort_by("part")

    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(parts.column(name).to_pylist()), kind)

    filters = parts.column("filter").to_pylist()
    known = parts.column("part").to_numpy() - first
    bits, starts = np.zeros((2, known.max(initial=-1) + 1), np.uint64)
    sizes = np.array([8 * len(f) for f in filters], np.uint64)
    bits[known], starts[known] = sizes, np.cumsum(sizes) - sizes
    # Words follow the parts, pairs don't.
    frequent = joined("frequent", np.uint64)
    order = np.argsort(frequent)
    word_counts = [np.zeros(0, np.uint8)]
    for words, counts in zip(parts.column("words"), parts.column("word_counts")):
        words, counts = words.as_buffer(), counts.as_buffer()
        word_counts.append(np.frombuffer(counts, f"u{8 * counts.size // words.size}"))
    return {
        "words": joined("words", np.uint64),
        "word_counts": np.concatenate(word_counts),
        "frequent": frequent[order],
        "frequent_levels": joined("frequent_levels", np.uint8)[order],
        "filter": np.frombuffer(b"".join(filters), np.uint8),
        "bits": bits,
        "starts": starts,
    }


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of wanted keys among sorted ones, 0 for those that are missing."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at].astype(np.int64), 0)


def _pair_counts(block: dict[str, np.ndarray], pairs: np.ndarray, part: np.ndarray, known: np.ndarray | int = 0) -> np.ndarray:
    """The counts of pairs as the filter has them, for pairs with their places of parts.

    Levels up to ``known`` are taken as set.
    """
    level = np.zeros(len(pairs), np.int64) + known
    left = np.flatnonzero(part < len(block["bits"]))
    left = left[block["bits"][part[left]] > 0]
    while len(left := left[level[left] < len(LEVELS)]):
        starts = block["starts"][part[left]]
        places = list(_positions(pairs[left], level[left] + 1, block["bits"][part[left]]))
        for at in places:
            at += starts
        for i, at in enumerate(places):
            hit = block["filter"][at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
            left, places[i + 1 :] = left[hit], [later[hit] for later in places[i + 1 :]]
        level[left] += 1
    # A level stands for all counts up to the next one.
    return np.concatenate([[0.0], np.sqrt(LEVELS[:-1] * (LEVELS[1:] - 1.0)), LEVELS[-1:]])[level]


def _score_block(shared, first: int, end: int, bits: int, tokens: int, distinct: int):
    """Adds up what the tokens whose parts lie from ``first`` to ``end`` contribute."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in slices(batches):
            if not batch.num_rows:
                continue
            words, starts = word_hashes(_lower(batch.column("text").to_pylist()))
            part = _part(words, bits)
            inside = (part >= first) & (part < end)
            own, at = np.unique(words, return_inverse=True)
            count = _found(block["words"], block["word_counts"], own)[at]
            pairs, places, at = np.unique(_pairs(words), return_index=True, return_inverse=True)
            known = _found(block["frequent"], block["frequent_levels"], pairs)
            seen = _pair_counts(block, pairs, np.where(inside, part - first, len(block["bits"]))[places], known)[at]
            share = (count + 0.5) / (tokens + 0.5 * (distinct + 1))
            columns = [
                inside.astype(np.int64),
                (inside & (count > 0)).astype(np.int64),
                np.where(inside, np.log10(share), 0.0),
                np.where(inside, np.log10((seen + PRIOR * share) / (count + PRIOR)), 0.0),
            ]
            columns = [pa.array(np.add.reduceat(c, starts)) for c in columns]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "text_hash", *SCORES])

    return score


SCORES = {"n_tokens": "long", "n_known": "long", "word_log10": "double", "log10": "double"}


def _blocks(model: DataFrame, bits: int, block_bytes: int) -> list[tuple[int, int]]:
    """Ranges of parts that hold at most ``block_bytes`` each, or a single part."""
    size = sum(F.length(c) for c in LOOKUPS)
    starts, held = [0], 0
    for part, length in sorted(model.select("part", size).collect()):
        if held and held + length > block_bytes:
            starts.append(part)
            held = 0
        held += length
    return list(zip(starts, [*starts[1:], 1 << bits]))


def score_texts(docs: DataFrame, model: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The log10 probability of each text under a model of :func:`fit_language_model`.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (its words and the end),
    ``n_known``, those that the model has seen, ``train_tokens``, the number of tokens it was
    fitted on, ``word_log10``, the probability by frequencies of single words alone, and
    ``log10``, that of the whole model. NULL counts as the empty text, which is just an end.
    Rows with equal or no ``doc_id`` are scored like others; other columns are ignored. A
    model fitted on nothing gives every text probability 1.
    """
    spark = docs.sparkSession
    tokens, distinct, bits = model.agg(F.sum("tokens"), F.sum("distinct"), F.max("bits")).first()
    tokens, distinct, bits = tokens or 0, distinct or 0, bits or 0
    texts = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), text_or_empty().alias("text"))
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash long, " + ", ".join(f"{c} {t}" for c, t in SCORES.items())
    scored = []
    for first, end in _blocks(model, bits, block_bytes):
        parts = model.where(F.col("part").between(first, end - 1)).select("part", *LOOKUPS)
        shared = spark.sparkContext.broadcast(_block(parts.toArrow(), first))
        scored.append(materialise(texts.mapInArrow(_score_block(shared, first, end, bits, tokens, distinct), schema), "text_scores"))
        shared.destroy()
    result = scored[0]
    if len(scored) > 1:
        # Each row has one line in each block; rows with the same id and text have equal ones.
        lines = reduce(DataFrame.unionByName, scored).groupBy("doc_id", "text_hash")
        sums = lines.agg(F.count("*").alias("_lines"), *[F.sum(c).alias(c) for c in SCORES])
        copies = (F.col("_lines") / len(scored)).cast("int")
        sums = sums.select("doc_id", *[(F.col(c) / copies).cast(t).alias(c) for c, t in SCORES.items()], F.explode(F.sequence(F.lit(1), copies)))
        result = sums
    return result.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "word_log10", "log10")
