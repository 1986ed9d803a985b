"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

Two documents are linked when their 64-bit fingerprints differ in at most ``MAX_BITS``
bits. Comparing all pairs is out of the question, so the bits are dealt into parts, each
with a threshold of its own. If the thresholds of ``m`` parts add up to ``MAX_BITS - m +
1``, two linked fingerprints are within the threshold in at least one part: were they
beyond it everywhere, they would differ in at least ``MAX_BITS + 1`` bits. So only
fingerprints that are near each other in some part are compared.

How the bits are dealt and what threshold each part gets decides how many candidates
there are. Bits that go together are put in one part, which leaves the parts independent,
and a dynamic program spreads the thresholds at the least estimated number of probes and
candidates. More parts give fewer probes, fewer parts give longer keys and so fewer
candidates; the estimate picks their number as well, from the size of the corpus.

Equal fingerprints are reduced to one before anything is compared, so a text with very
many copies costs no more than one. The links of a fingerprint are bounded by the number
of values within ``MAX_BITS`` bits, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import materialise, slices, text_or_empty
from tarmac.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Parts that the bits may be dealt into.
PARTS = range(2, MAX_BITS + 2)
#: Shingle hashes whose bits are added up at a time, which bounds memory for long texts.
BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if it is in over half the shingle hashes.

    ``A`` to ``Z`` are lower-cased. Shingles are runs of ``shingle_words`` words joined by
    spaces, repeats included; a shorter text is one shingle, and one without words has
    fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, a hash of the text and its fingerprint, for every row.

    The fingerprint is a signed 64-bit integer.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    texts = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), text_or_empty().alias("text"))
    return texts.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def bit_pairs(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have bits ``i`` and ``j`` both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            octets = batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            total, n = total + bits.T @ bits, n + len(bits)
        cells = np.append(total.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    rows = prints.select("fingerprint").mapInArrow(count, "cell long, n long").groupBy("cell").sum("n").toPandas()
    cells = np.zeros(BITS * BITS + 1)
    cells[rows["cell"].to_numpy(np.int64)] = rows["sum(n)"].to_numpy(float)
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size, correlated ones together."""
    share = together / max(n, 1)
    p = share.diagonal()
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    correlation = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for i in range(parts):
        size = (BITS + i) // parts
        group = [max(left, key=lambda b: (correlation[b, sorted(left)].sum(), -b))]
        while len(group) < size:
            group.append(max(left - {*group}, key=lambda b: (correlation[b, group].sum(), -b)))
        groups.append(sorted(group))
        left -= {*group}
    return groups


def _near_shares(differ: np.ndarray) -> np.ndarray:
    """The share of random pairs that differ in at most 0, 1, ... of the given bits."""
    shares = np.array([1.0])
    for d in differ:
        shares = np.append(shares * (1 - d), 0) + np.append(0, shares * d)
    return np.cumsum(shares)[: MAX_BITS + 1]


def spread_thresholds(n: int, differ: np.ndarray, groups: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """The least estimated cost and the threshold of each group; -1 leaves a group out.

    ``differ`` is the share of pairs that differ in each bit. A group costs its probes,
    one for each value within the threshold, and the candidates that share a value.
    """
    best = {0: (0.0, [])}
    for group in groups:
        near, probes, costs = _near_shares(differ[group]), 0, [0.0]
        for threshold in range(max_bits + 1):
            probes += len(list(combinations(group, threshold)))
            costs.append(n * (probes + 1.0) + near[threshold] * n * n)
        # Keys count used thresholds plus one, so that leaving a group out adds nothing.
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for more, extra in enumerate(costs):
                if used + more <= max_bits + 1:
                    option = (cost + extra, [*chosen, more - 1])
                    following[used + more] = min(following.get(used + more, option), option)
        best = following
    return best[max_bits + 1]


def plan_parts(n: int, together: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, list[int]]]:
    """For each part to probe its bit mask and the bits to flip in it, from 0 flips up."""
    p = together.diagonal() / max(n, 1)
    differ = 2 * p * (1 - p)
    plans = []
    for parts in PARTS:
        groups = group_bits(n, together, parts)
        cost, thresholds = spread_thresholds(n, differ, groups, max_bits)
        plans.append((cost, groups, thresholds))
    _, groups, thresholds = min(plans, key=lambda plan: plan[0])
    return [
        (sum(1 << b for b in group), [sum(1 << b for b in flip) for k in range(t + 1) for flip in combinations(group, k)])
        for group, t in zip(groups, thresholds)
        if t >= 0
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has a column ``fingerprint`` without repeats. A pair can come up more than
    once, when it is near in several parts.
    """
    parts = plan_parts(*bit_pairs(prints), max_bits)

    def at(part: int, mask: int, flip: Column) -> Column:
        key = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(flip)
        return F.struct(F.lit(part).alias("part"), key.alias("key"))

    def probe_part(part: int, mask: int, flips: list[int]) -> Column:
        return F.transform(F.lit([_signed(f) for f in flips]), lambda flip: at(part, mask, flip))

    own = F.array(*[at(i, mask, F.lit(0)) for i, (mask, _) in enumerate(parts)])
    probes = F.concat(*[probe_part(i, mask, flips) for i, (mask, flips) in enumerate(parts)])
    index = prints.select(F.col("fingerprint").alias("b"), F.explode(own).alias("at")).select("b", "at.*")
    probe = prints.select(F.col("fingerprint").alias("a"), F.explode(probes).alias("at")).select("a", "at.*")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    same = (probe["part"] == index["part"]) & (probe["key"] == index["key"])
    return probe.join(index, same & (F.col("a") < F.col("b")) & near).select("a", "b")


#: What puts the documents of a group in order: those with an id first, by id and text.
_ORDER = ["isnull(doc_id) AS no_id", "doc_id", "text_hash"]


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the least ``doc_id`` that can be reached over links between
    documents whose fingerprints differ in at most ``max_bits`` bits, the document itself
    included. NULL and empty texts have fingerprint 0 and are linked like any other. A
    NULL ``doc_id`` is never a ``component_id`` unless its group has no other. ``kept`` marks
    the document with that id. If several texts of the group share it, the one with the
    least ``text_hash`` is marked, and only rows that repeat both are marked together. Other
    columns are ignored.
    """
    prints = materialise(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min(F.struct(*map(F.expr, _ORDER))).alias("first")), "distinct_fingerprints")
    components = connected_components(near_fingerprints(distinct, max_bits))
    linked = components.join(distinct, F.col("node") == F.col("fingerprint"))
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    of_print = components.join(least, "component").select(F.col("node").alias("_node"), "least")
    # Written, so that Spark can split the partition of a fingerprint with many documents.
    of_print = materialise(
        distinct.join(of_print, F.col("fingerprint") == F.col("_node"), "left").select(
            F.col("fingerprint").alias("_fingerprint"), F.coalesce("least", "first").alias("_least")
        ),
        "fingerprint_components",
    )
    grouped = prints.join(of_print, F.col("fingerprint") == F.col("_fingerprint"))
    kept = F.col("doc_id").eqNullSafe(F.col("_least.doc_id")) & (F.col("text_hash") == F.col("_least.text_hash"))
    return grouped.select("doc_id", "text_hash", "fingerprint", F.col("_least.doc_id").alias("component_id"), kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the least ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so an id that stands on several texts costs
    none of them but the near copies, and rows without an id are treated like others. Rows
    that repeat both stay or go together. All columns are kept, whatever their names.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias("_dropped_id"), F.col("text_hash").alias("_dropped_text"))
    dropped = materialise(dropped.distinct(), "near_duplicates")
    same = docs["doc_id"].eqNullSafe(F.col("_dropped_id")) & (F.xxhash64(text_or_empty(docs["text"])) == F.col("_dropped_text"))
    return docs.join(dropped, same, "left_anti")
