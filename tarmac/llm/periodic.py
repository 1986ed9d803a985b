"""Stretches of a text in which the same words come again and again.

A run is a stretch of consecutive words with a period, long enough for the period to show.
Runs are found by the branching-tandem test on an enhanced suffix array:

* Two equal neighbouring blocks of ``d`` words, not followed by the word that would carry
  the repetition on, are two suffixes ``d`` apart whose common prefix is exactly ``d``. They
  lie in different children of one interval of the suffix array with common prefix ``d``.
* So for each such interval the suffixes of all children but the largest look up whether
  the suffix ``d`` words on, or back, is in the interval too. That way each suffix is looked
  at a logarithmic number of times, and no tree is built.
* Such a pair marks the end of a run. Rotating it to the left as long as words keep matching
  gives the run's start. Pairs that only restate a run by a multiple of its period merge
  into it.

Every pair of neighbouring words in a run occurs in it more than once. Only stretches of
such pairs get a suffix array, which most texts don't have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.common import slices, text_or_empty
from tarmac.llm.word_hashes import mixed, word_hashes

#: A run has at least so many words, and so many times its period.
LEAST_WORDS = 24
LEAST_REPEATS = 3

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in order, and each suffix's place in it."""
    rank, width, n = np.unique(words, return_inverse=True)[1], 1, len(words)
    while True:
        following = np.zeros(n, np.int64)
        following[: max(n - width, 0)] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        if rank[order[-1]] == n - 1:
            return order, rank
        width *= 2


def common_prefixes(words: list[int], order: list[int], rank: list[int]) -> list[int]:
    """How much each suffix shares with the one before it in order; 0 for the first."""
    common, same, n = [0] * len(words), 0, len(words)
    for start, place in enumerate(rank):
        if place:
            other = order[place - 1]
            while start + same < n and other + same < n and words[start + same] == words[other + same]:
                same += 1
            common[place] = same
            same -= same > 0
        else:
            same = 0
    return common


def _tandems(order: list[int], rank: list[int], depth: int, children: list[int]) -> Iterator[tuple[int, int]]:
    """End and period of the pairs that branch in one interval.

    ``children`` holds where each child of the interval starts, and where the last one ends.
    """
    left, right = children[0], children[-1]
    largest = max(range(len(children) - 1), key=lambda i: children[i + 1] - children[i])
    for i in range(len(children) - 1):
        if i == largest:
            continue
        low, high = children[i], children[i + 1]
        for start in order[low:high]:
            if start + depth < len(order):
                place = rank[start + depth]
                if left <= place < right and not low <= place < high:
                    yield start + 2 * depth, depth
            if start >= depth:
                place = rank[start - depth]
                if left <= place < right and not low <= place < high:
                    yield start + depth, depth


def branching_tandems(words: np.ndarray) -> set[tuple[int, int]]:
    """End and period of every pair of equal blocks that can't be carried on to the right."""
    order, rank = (x.tolist() for x in suffix_array(words))
    common = common_prefixes(words.tolist(), order, rank)
    found: set[tuple[int, int]] = set()
    # Open intervals, each with its depth and where its children start.
    stack: list[tuple[int, list[int]]] = [(0, [0])]
    for place in range(1, len(order) + 1):
        depth = common[place] if place < len(order) else 0
        start = place - 1
        while stack[-1][0] > depth:
            deeper, children = stack.pop()
            found.update(_tandems(order, rank, deeper, [*children, place]))
            start = children[0]
        if stack[-1][0] < depth:
            stack.append((depth, [start]))
        stack[-1][1].append(place)
    return found


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as ``(start, length, period)`` with the smallest period of each."""
    values, found = words.tolist(), []
    last_end, reached = -1, 0
    for end, period in sorted(branching_tandems(words)):
        start = end - 2 * period
        if end == last_end and reached <= start:
            continue  # a multiple of the period of a run with the same end
        while start and values[start - 1] == values[start - 1 + period]:
            start -= 1
        reached = min(reached, start) if end == last_end else start
        last_end = end
        if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
            found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_stretches(hashes: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches that can hold a run, as ``(text, first word, end)``, counted in each text."""
    ends = np.append(starts[1:], len(hashes)) - 1
    text = np.repeat(np.arange(len(starts)), ends + 1 - starts)
    pairs = mixed(hashes[:-1] ^ mixed(hashes[1:] + text[:-1].astype(np.uint64)))
    _, group, count = np.unique(pairs, return_inverse=True, return_counts=True)
    again = np.append(count[group] > 1, False)
    again[ends] = False  # the pair of a text's end and the next text's first word
    again[ends[ends > starts] - 1] = False  # the pair of a text's last word and its end
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]])))
    first, last = edges[::2], edges[1::2]
    long = last - first + 1 >= LEAST_WORDS
    return [(t, int(a - starts[t]), int(b + 1 - starts[t])) for t, a, b in zip(text[first[long]].tolist(), first[long], last[long])]


def find_runs(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as ``(start, length, period)``, by start and then period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if texts:
        hashes, starts = word_hashes(texts)
        for text, first, end in repetitive_stretches(hashes, starts):
            words = hashes[starts[text] + first : starts[text] + end]
            found[text].extend((first + start, length, period) for start, length, period in runs_of(words))
    return found


def collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text, joined by spaces, with one period of each run."""
    words = text.split()
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)])


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each document and its text with one period of each.

    Returns one row per row of ``docs``: ``doc_id``, ``runs``, an array of ``start, length,
    period`` in words, by start and then period, and ``collapsed``, the words that stay,
    joined by one space. A run has its smallest period, at least :data:`LEAST_WORDS` words
    and :data:`LEAST_REPEATS` periods, and can't be extended. NULL and empty texts have no
    runs. Rows with equal or no ``doc_id`` are treated like others; other columns are ignored.
    """
    id_type = dict(docs.dtypes)["doc_id"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t.encode() for t in batch.column(1).to_pylist()]
            found = find_runs(texts)
            runs = [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found]
            collapsed = [collapse(t, r).decode() for t, r in zip(texts, found)]
            columns = [batch.column(0), pa.array(runs, RUNS), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    schema = f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(scan, schema)
