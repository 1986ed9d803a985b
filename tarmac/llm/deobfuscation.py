"""Restoring words that were disguised to get past filters.

Writers hide words by look-alike signs (``1d10t``), stretched letters (``stuuupid``) and
spacing (``s t u p i d``, ``stu pid``). Each sign of such a string stands for one or more letters, or
for nothing, which makes a lattice of readings. A character language model, counted over
the whole corpus, says how likely each reading is, and the Viterbi algorithm finds the
best one.

A space between spelt-out letters stands for nothing or for the end of a word. Three
letters of context don't always tell which, so all words of likely readings are taken.
Chunks of several letters can join to almost anything. They are only read as words that the
caller knows, where one word is likelier than several.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.common import slices, text_or_empty

#: Letters that a sign can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
#: Log-probabilities of the channel: a sign for a letter, and a letter written twice.
DISGUISED, DOUBLED = -1.0, -1.0
#: That of a space within a word. Nearly all spaces end words.
BROKEN = -5.0
#: How far, as a log-probability, a way to cut spelt-out letters into words may lie behind
#: the best one, and the most letters of a word in it.
CUT_MARGIN, CUT_LETTERS = 4.0, 64
#: Spelt-out pairs and triples that are remembered with their readings.
REMEMBERED = 5_000
#: Look-alikes, other than digits, that can end a word, and marks that stand for no letter.
ENDING_SIGNS = tuple("$@!|+*")
CLOSING = ".,;:?&%#\"')"

# Character classes of the language model: 0 ends words, then a to z, then the Latin-1
# letters from U+00DF, and one class for all other letters.
CLASSES = 26 + 33 + 2
OTHER_LETTER = CLASSES - 1
_CLASS_OF = np.zeros(0x101, np.int32)
_CLASS_OF[0x61:0x7B] = np.arange(1, 27)
_CLASS_OF[0xDF:0x100] = np.arange(27, 60)
_CLASS_OF[0xF7] = 0
_CLASS_OF[0x100] = OTHER_LETTER

_SIGNS = "".join(map(re.escape, LOOKALIKES))
_LETTER = r"[^\W\d_]"
#: A sign before a letter, or digits between or after letters; closing marks don't count.
_DISGUISED = re.compile(rf"[{_SIGNS}]{_LETTER}|{_LETTER}\d+$")
_STRETCHED = re.compile(rf"({_LETTER})\1\1")
_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ ._*-][^\W_])+(?![^\W_])")


def character_classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    return _CLASS_OF[np.minimum(points, 0x100)]


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """How often each three character classes follow each other in all texts of ``docs``.

    Tasks return at most one row for each of the ``CLASSES ** 3`` cells, and Spark adds
    them up, so what reaches the driver doesn't depend on the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in slices(batches):
            c = character_classes("  ".join(["", *batch.column(0).to_pylist(), ""]))
            total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=len(total))
            del batch
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    found = docs.select(text_or_empty().alias("text")).mapInArrow(count, "cell long, n long")
    rows = found.groupBy("cell").sum("n").toPandas()
    counts = np.zeros(CLASSES**3, np.int64)
    counts[rows["cell"].to_numpy(np.int64)] = rows["sum(n)"].to_numpy(np.int64)
    return counts.reshape(CLASSES, CLASSES, CLASSES)


class Restorer:
    """Reads disguised strings with a character language model."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(0) + 1.0
        backed_off = (pairs / pairs.sum(1, keepdims=True))[None]
        self.spelt: dict[str, set[str]] = {}
        self.log_p = np.log((counts + 5 * backed_off) / (counts.sum(2, keepdims=True) + 5))

    def readings(self, span: str) -> Iterator[list[tuple[str, float]]]:
        """For each sign or stretched letter of ``span`` what it can stand for."""
        for m in re.finditer(r"(.)\1*", span, re.DOTALL):
            sign, times = m[1], len(m[0])
            if sign in LOOKALIKES:
                options = [(letter, DISGUISED) for letter in LOOKALIKES[sign]]
                yield from [options] * min(times, 2)
            elif sign.isalpha():
                yield [(sign, 0.0)] if times == 1 else [(sign, DOUBLED if times == 2 else 0.0), (sign * 2, 0.0 if times == 2 else DOUBLED)]

    def restore(self, span: str) -> str:
        """The most likely letters behind ``span``."""
        best = {(0, 0): (0.0, None)}
        for options in self.readings(span):
            following: dict = {}
            for (a, b), (score, path) in best.items():
                for letters, cost in options:
                    x, y, total = a, b, score + cost
                    for z in character_classes(letters).tolist():
                        total += self.log_p[x, y, z]
                        x, y = y, z
                    if total > following.get((x, y), (-np.inf,))[0]:
                        following[x, y] = (total, (path, letters))
            best = following or best
        _, path = max(((s + self.log_p[a, b, 0], p) for (a, b), (s, p) in best.items()), key=lambda x: x[0])
        letters = []
        while path:
            path, last = path
            letters.append(last)
        return "".join(reversed(letters))

    def restore_word(self, word: str) -> str | None:
        """The restored form of a lower-case word, or None if it isn't disguised."""
        core = word.rstrip("!$*+|" + CLOSING)
        if _DISGUISED.search(core) or _STRETCHED.search(core):
            return self.restore(core)
        return None

    def restore_ending(self, word: str) -> str | None:
        """A lower-case word with the signs at its end read as letters, or None without any.

        An exclamation mark counts as a letter only if no other sign stands before it.
        """
        for core in (word.rstrip("!" + CLOSING), word.rstrip(CLOSING)):
            if core[-1:] in ENDING_SIGNS and re.search(_LETTER, core):
                return self.restore(core)
        return None

    def cut(self, letters: str) -> set[str]:
        """The words of all likely ways to cut ``letters`` into words."""
        c, n = character_classes(letters), len(letters)
        # What each letter costs after two others, and what the end of a word costs there.
        inner = np.concatenate([[0.0, 0.0], self.log_p[c[:-2], c[1:-1], c[2:]]])[:n].cumsum()
        ending = np.concatenate([self.log_p[0, c[:1], 0], self.log_p[c[:-1], c[1:], 0]])

        def words_from(i: int) -> np.ndarray:
            """The log-probabilities of the words of 1, 2, ... letters that start at ``i``."""
            p = ending[i : i + CUT_LETTERS].copy()
            p[0] = self.log_p[0, c[i], 0]
            p += self.log_p[c[i - 1] if i else 0, 0, c[i]]
            if len(p) > 1:
                p[1:] += self.log_p[0, c[i], c[i + 1]] + inner[i + 1 : i + len(p)] - inner[i + 1]
            return p

        before, after = np.full(n + 1, -np.inf), np.zeros(n + 1)
        before[0] = 0.0
        for i in range(n):
            p = words_from(i)
            reached = before[i + 1 : i + 1 + len(p)]
            np.maximum(reached, before[i] + p, out=reached)
        found = set()
        for i in reversed(range(n)):
            p = words_from(i) + after[i + 1 : i + 1 + CUT_LETTERS]
            after[i] = p.max()
            found |= {letters[i : i + k + 1] for k in np.flatnonzero(before[i] + p >= before[n] - CUT_MARGIN).tolist()}
        return found

    def word_log(self, word: str) -> float:
        """The log-probability of a word."""
        c = np.concatenate([[0, 0], character_classes(word), [0]])
        return float(self.log_p[c[:-2], c[1:-1], c[2:]].sum())

    def join_chunks(self, words: list[str], known: frozenset[str], beginnings: frozenset[str]) -> set[str]:
        """Those of the words ``known`` that are broken into neighbours in a lower-case text.

        ``words`` are the text's in order, and ``beginnings`` all beginnings of known words.
        """
        found = set()
        for start in [i for i, word in enumerate(words) if word in beginnings]:
            whole, apart = words[start], 0.0
            for before, chunk in pairwise(words[start : start + CUT_LETTERS]):
                joined = (whole + chunk).rstrip("!" + CLOSING)
                if joined in known and joined not in found:
                    last = joined[len(whole) :]
                    if last and self.word_log(joined) + BROKEN > apart + self.word_log(before) + self.word_log(last):
                        found.add(joined)
                whole += chunk
                if whole not in beginnings:
                    break
                apart += self.word_log(before) - BROKEN
        return found

    def restore_spaced(self, text: str) -> set[str]:
        """The words that are spelt out letter by letter in a lower-case text."""
        words = set()
        for m in _SPACED.finditer(text):
            # Every other character is a space or a mark that stands for one.
            spelt = m[0][::2]
            if (found := self.spelt.get(spelt)) is None:
                letters = self.restore(" ".join(spelt))
                found = {letters, *self.cut(letters)} if letters else set()
                # Pairs and triples are often just short words, and come up again.
                if len(spelt) <= 3 and len(self.spelt) < REMEMBERED:
                    self.spelt[spelt] = found
            words |= found
        return words
