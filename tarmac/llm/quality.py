"""Quality of texts, scored by a generalised additive model with pairwise interactions.

The score is the logistic function of a sum of table entries: one table for each feature
of a text, and one for each of a few pairs of features. The tables are learned by cyclic
boosting: in turn, each feature adds a small tree over its own bins to its table, so that
no feature crowds out another. Then the pairs that explain most of what is left are fitted
in the same way. Every table can be read as a curve, and scoring only looks up bins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.common import slices, text_or_empty

FEATURES = (
    "log_words", "mean_word_length", "distinct_word_share", "top_word_share",
    "repeated_neighbour_share", "distinct_line_share", "letter_share", "upper_share",
    "digit_share", "space_share", "symbol_share", "top_symbol_share", "symbol_word_share", "byte_entropy",
)
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 60, 30, 6
RATE, SHRINK = 0.2, 2.0
#: Texts with this score or more count as good.
THRESHOLD = 0.3

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LETTER = _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_SYMBOL = ~(_LETTER | _DIGIT | _SPACE)
#: Marks that end or join clauses in ordinary prose.
_PROSE = np.isin(_BYTES, list(b".,;:'\"-?()"))


def text_features(text: str) -> tuple[float, ...]:
    """The :data:`FEATURES` of a whole text; an empty one has shares of 0."""
    raw = text.encode("utf-8", "replace")
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    n = len(words) or 1
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, shares = len(raw) or 1, counts[counts > 0] / (len(raw) or 1)
    symbols = counts * (_SYMBOL & ~_PROSE)
    frequency = Counter(words)
    return (
        float(np.log1p(len(words))),
        sum(map(len, words)) / n,
        len(frequency) / n,
        max(frequency.values(), default=0) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / (len(lines) or 1),
        float(counts[_LETTER].sum() / size),
        float(counts[_UPPER].sum() / size),
        float(counts[_DIGIT].sum() / size),
        float(counts[_SPACE].sum() / size),
        float(counts[_SYMBOL].sum() / size),
        float(symbols.max() / size),
        float(symbols.sum() / n),
        float(-(shares * np.log2(shares)).sum()),
    )


@dataclass
class AdditiveModel:
    """``edges[f]`` cut feature ``f`` into bins; tables hold what each bin adds."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probabilities for rows of features."""
        margin = np.full(len(x), self.bias)
        for f, edges in enumerate(self.edges):
            margin += self.tables[f, np.searchsorted(edges, x[:, f], "right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            margin += table[
                np.searchsorted(self.pair_edges[a], x[:, a], "right"),
                np.searchsorted(self.pair_edges[b], x[:, b], "right"),
            ]
        return 1 / (1 + np.exp(-margin))


def _best_cut(slope: np.ndarray, curve: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best cut of a row of bins in two."""
    left, left_curve = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    right, right_curve = slope.sum() - left, curve.sum() - left_curve
    gain = left**2 / (left_curve + SHRINK) + right**2 / (right_curve + SHRINK)
    cut = int(np.argmax(gain))
    return float(gain[cut]), cut + 1


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int = 2) -> np.ndarray:
    """What a tree of up to ``2 ** depth`` leaves over a row of bins adds to each."""
    if depth and len(slope) > 1:
        _, cut = _best_cut(slope, curve)
        return np.concatenate([_tree(slope[:cut], curve[:cut], depth - 1), _tree(slope[cut:], curve[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (curve.sum() + SHRINK))


def _pair_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain of the best cut of a grid in four, and what it adds to each cell."""
    best = (-1.0, 0, 0)
    for i in range(1, len(slope)):
        gains = [_best_cut(part.sum(0), weight.sum(0)) for part, weight in ((slope[:i], curve[:i]), (slope[i:], curve[i:]))]
        if (gain := gains[0][0] + gains[1][0]) > best[0]:
            best = (gain, i, (gains[0][1], gains[1][1]))
    gain, i, cuts = best
    table = np.empty_like(slope)
    for rows, cut in ((slice(0, i), cuts[0]), (slice(i, None), cuts[1])):
        for columns in (slice(0, cut), slice(cut, None)):
            table[rows, columns] = slope[rows, columns].sum() / (curve[rows, columns].sum() + SHRINK)
    return gain, table


def fit_additive_model(x: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Learns the tables from rows of features and labels 0 or 1.

    Without rows, or with one label alone, the score is close to that label's share.
    """
    n, features = x.shape
    cut = lambda column, bins: np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0)
    edges, pair_edges = [cut(c, BINS) for c in x.T], [cut(c, PAIR_BINS) for c in x.T]
    bins = np.array([np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)]).reshape(features, n)
    pair_bins = np.array([np.searchsorted(e, c, "right") for e, c in zip(pair_edges, x.T)]).reshape(features, n)
    rate = (label.sum() + 1) / (n + 2)
    bias = float(np.log(rate / (1 - rate)))
    margin, tables = np.full(n, bias), np.zeros((features, BINS))

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return label - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(features):
            slope, curve = slopes()
            added = RATE * _tree(np.bincount(bins[f], slope, BINS), np.bincount(bins[f], curve, BINS))
            tables[f] += added
            margin += added[bins[f]]

    def pair_step(a: int, b: int) -> tuple[float, np.ndarray, np.ndarray]:
        cell = pair_bins[a] * PAIR_BINS + pair_bins[b]
        grid = [np.bincount(cell, v, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for v in slopes()]
        return *_pair_tree(*grid), cell

    every = [(a, b) for a in range(features) for b in range(a + 1, features)]
    pairs = sorted(every, key=lambda p: -pair_step(*p)[0])[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for i, pair in enumerate(pairs):
            _, table, cell = pair_step(*pair)
            pair_tables[i] += RATE * table
            margin += RATE * table.ravel()[cell]
    return AdditiveModel(edges, pair_edges, tables, pairs, pair_tables, bias)


def fit_quality(sample: DataFrame) -> AdditiveModel:
    """A model of the labelled texts ``sample``, a table ``(text, label)``.

    ``sample`` is bounded by its maker, see :func:`tarmac.llm.training.labelled_sample`;
    its features, a few numbers for each text, are fitted on the driver.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [list(text_features(t)) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "label"])

    rows = sample.mapInArrow(features, "x array<double>, label int").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES))
    order = np.lexsort(x.T)  # so that the fit doesn't depend on the order of the rows
    return fit_additive_model(x[order], rows["label"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``quality`` from 0 to 1, higher for texts likelier good.

    It reads whole texts and nothing else; a NULL text scores as an empty one. One row per
    row of ``docs``, whatever their ids.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = np.array([text_features(t) for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "quality"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(score, "doc_id long, quality double")
