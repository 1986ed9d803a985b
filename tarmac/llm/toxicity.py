"""Toxicity of texts, scored after disguised words are restored.

Insults come inflected and disguised, so a fixed list of words misses them. The model
learns which word beginnings mark toxic texts, and reads texts as
:mod:`tarmac.llm.deobfuscation` restores them.

The classifier is a sum of weights of word beginnings, fitted by boosting: each step adds
weight to the one beginning that best explains what is left unexplained. Words that only
share a text with an insult therefore get none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import REMEMBERED_BYTES, WORD_BYTES, materialise, slices
from tarmac.llm.deobfuscation import Restorer, trigram_counts

#: Lengths of the word beginnings that can carry weight.
BEGINNINGS = range(3, 9)
#: A beginning is a candidate if so many toxic training texts have it, and so many times
#: their usual share of the texts that do. So many candidates are fitted at most, the most
#: frequent ones.
MIN_TEXTS, MIN_LIFT, CANDIDATES = 4, 3.0, 20_000
#: Steps of boosting, the shrinkage of each, and the gain below which it stops.
STEPS, SHRINK, MIN_GAIN = 300, 1.0, 1.0
#: Texts with this score or more count as toxic.
THRESHOLD = 0.3

_WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    restorer: Restorer
    weights: dict[str, float]
    bias: float
    #: Whole words that make a text toxic alone, to be found when they are broken into chunks.
    words: frozenset[str] = frozenset()


def word_features(word: str, restorer: Restorer) -> set[str]:
    """The beginnings of a word as written and as restored; ``$`` closes a whole word."""
    readings = _WORDS.findall(word)
    readings += filter(None, (restorer.restore_word(word), restorer.restore_ending(word)))
    return {f"{r}$"[:n] for r in readings for n in BEGINNINGS if n <= len(r) + 1}


def _words(text: str, restorer: Restorer) -> set[str]:
    text = text.lower()
    return {*text.split(), *restorer.restore_spaced(text)}


def _training_features(sample: DataFrame, restorer: Restorer) -> DataFrame:
    """The features of each text, and the words of toxic ones."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [
                sorted(set().union(*(word_features(w, restorer) for w in _words(text, restorer))))
                for text in batch.column(0).to_pylist()
            ]
            words = [sorted({*_WORDS.findall(text.lower())}) if label else [] for text, label in zip(*map(pa.Array.to_pylist, batch.columns))]
            lists = [pa.array(x, pa.list_(pa.string())) for x in (found, words)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *lists], ["label", "features", "words"])
            del batch

    return sample.mapInArrow(features, "label int, features array<string>, words array<string>")


def _marked_words(texts: DataFrame, weights: dict[str, float], bias: float) -> frozenset[str]:
    """The words of toxic training texts that make a text toxic without any other."""
    marks = [name for name, weight in weights.items() if weight > 0]
    if not marks:
        return frozenset()
    closed = F.concat("word", F.lit("$"))
    own = F.array(*[F.substring(closed, 1, n) for n in BEGINNINGS])
    words = texts.select(F.explode("words").alias("word")).distinct().where(F.arrays_overlap(own, F.lit(marks)))
    least = np.log(THRESHOLD / (1 - THRESHOLD)) - bias
    marked = (r["word"] for r in words.toLocalIterator())
    return frozenset(w for w in marked if sum(weights.get(f"{w}$"[:n], 0) for n in BEGINNINGS if n <= len(w) + 1) >= least)


def boost(rows: np.ndarray, columns: np.ndarray, label: np.ndarray, n_columns: int) -> tuple[np.ndarray, float]:
    """Weights of yes-or-no features and a bias that explain ``label``.

    ``rows`` and ``columns`` pair each text with each feature that it has.
    """
    # The bias is one more feature, which every text has.
    rows = np.concatenate([rows, np.arange(len(label))])
    columns = np.concatenate([columns, np.full(len(label), n_columns)])
    weights, margin = np.zeros(n_columns + 1), np.zeros(len(label))
    order = np.argsort(columns, kind="stable")
    by_column, starts = rows[order], np.searchsorted(columns[order], np.arange(n_columns + 2))
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-margin))
        slope = np.bincount(columns, (label - p)[rows], n_columns + 1)
        curve = np.bincount(columns, (p * (1 - p))[rows], n_columns + 1) + SHRINK
        best = int(np.argmax(slope**2 / curve))
        if slope[best] ** 2 / curve[best] < MIN_GAIN:
            break
        step = float(np.clip(slope[best] / curve[best], -4, 4))
        weights[best] += step
        margin[by_column[starts[best] : starts[best + 1]]] += step
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, sample: DataFrame) -> ToxicityModel:
    """A model of the labelled texts ``sample``, a table ``(text, label)``.

    The character language model is counted over all of ``docs``. ``sample`` is bounded by
    its maker, see :func:`tarmac.llm.training.labelled_sample`. Without any toxic text in
    it no word carries weight, and all scores are equal.
    """
    restorer = Restorer(trigram_counts(docs))
    texts = materialise(
        _training_features(sample, restorer).withColumn("row", F.monotonically_increasing_id()), "toxicity_features"
    )
    label = texts.select("row", "label").orderBy("row").toPandas()
    total, toxic = max(1, len(label)), label["label"].sum()
    # Where most labels are toxic, no word can be that much likelier in toxic texts.
    share = float(toxic) / total
    least_share = min(MIN_LIFT * share, (1 + share) / 2)
    with_label = texts.select("row", "label", F.explode("features").alias("feature"))
    candidates = (
        with_label.groupBy("feature")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
        .where((F.col("toxic") >= MIN_TEXTS) & (F.col("toxic") >= F.col("texts") * least_share))
        .orderBy(F.desc("toxic"), "feature")
        .limit(CANDIDATES)
        .select("feature")
    )
    names = [r["feature"] for r in candidates.toLocalIterator()]
    index = {name: i for i, name in enumerate(names)}
    listed = texts.select("row", F.array_intersect("features", F.lit(names) if names else F.array().cast("array<string>")).alias("features"))
    pairs = listed.select("row", F.explode("features").alias("feature")).toPandas()
    weights, bias = boost(
        np.searchsorted(label["row"].to_numpy(), pairs["row"].to_numpy()),
        pairs["feature"].map(index).to_numpy(np.int64),
        label["label"].to_numpy(float),
        len(names),
    )
    marked = {n: float(w) for n, w in zip(names, weights) if w}
    return ToxicityModel(restorer, marked, bias, _marked_words(texts, marked, bias))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None, name: str = "toxicity"
) -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1, higher for texts likelier toxic.

    ``keep`` names the columns to return, all by default. The score reads whole texts and
    nothing else. Empty and NULL texts get the score of a text without any marked word. An
    existing column of that name is replaced.
    """
    columns = [c for c in keep or docs.columns if c.lower() != name.lower()]
    # A text that is kept is sent to Python once, as part of its row.
    place = next((i for i, c in enumerate(columns) if c.lower() == "text"), None)
    row = F.struct(*[docs[f"`{c}`"] for c in columns]).alias("_row")
    packed = docs.select(row, *([docs["text"].alias("_text")] if place is None else []))
    beginnings = frozenset(word[:n] for word in model.words for n in range(1, len(word)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, marks, held = set(), {}, 0
        # Scored rows go back a slice at a time, so no second batch of texts builds up.
        for part in slices(batches):
            scores, rows = [], part.column("_row")
            for text in (part.column("_text") if place is None else rows.field(place)).to_pylist():
                text = (text or "").lower()
                listed = text.split()
                words = {*listed, *model.restorer.restore_spaced(text), *model.restorer.join_chunks(listed, model.words, beginnings)}
                if held > REMEMBERED_BYTES:
                    known, marks, held = set(), {}, 0
                for word in words - known:
                    held += len(word) + WORD_BYTES
                    if found := model.weights.keys() & word_features(word, model.restorer):
                        marks[word] = found
                known |= words
                found = set().union(*(marks[w] for w in words & marks.keys()))
                scores.append(1 / (1 + np.exp(-model.bias - sum(map(model.weights.get, found)))))
            yield pa.RecordBatch.from_arrays([rows, pa.array(scores, pa.float64())], ["_row", "_score"])
            del part, rows

    schema = packed.select("_row", F.lit(0.0).alias("_score")).schema
    return packed.mapInArrow(score, schema).select("_row.*", F.col("_score").alias(name))
