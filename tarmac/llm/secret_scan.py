"""Secrets in texts: known key shapes, and passwords told apart by their guess cost.

Keys of known shape are found by patterns. A password has no shape, only a place: after
``password:``, ``login=`` and the like, where ordinary words stand as well. What sets it
apart is how many guesses it takes. A dynamic program finds the cheapest way to put a value
together from frequent words, dates, repeats, keyboard walks and brute force, as an attacker
would. A value that stays expensive is a secret; ``secret: yes`` is not.

Words are ranked by how often the corpus uses them. Tasks hold only the most frequent ones.
Any other word alone takes so many guesses that a cheap value has one of them at most, so
the few places where one would make a value cheap are looked up in the table of all words.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import materialise, slices, text_or_empty

#: Kinds of findings in the order in which they are listed at one place: pattern, the group
#: that is measured, and its least length. Shorter matches are dropped.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Names of credentials, also as a part of longer names. The short ones are no part of a
#: longer word: ``DB_PASS`` counts, ``compass`` doesn't.
CREDENTIAL = re.compile(
    r"password|passwd|passphrase|passcode|pwd|login|credential|secret|token|(?:api|auth|pass)[_-]?key"
    r"|(?<![^\W\d_])(?:pass|pin|auth)(?![^\W\d_])",
    re.IGNORECASE,
)
_ASSIGNED = re.compile("[:=]")
_NOT_IN_NAMES = re.compile(r"[^\w-]")
_VALUE = re.compile(r"""\x20*["']?([^\s"'<>]{6,})""")
GUESSED = "guessed"
#: Guesses, as a power of ten, from which a value counts as a secret.
SECRET_COST = 8.0
#: Ranked words that every task holds, and the least length of one. Two words beyond them must
#: take more guesses than :data:`SECRET_COST`.
WORDS, WORD_LETTERS = 20_000, 3
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000

KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_BESIDE = {frozenset(pair) for row in KEYBOARD for pair in zip(row, row[1:])}
_BESIDE |= {frozenset((a, b)) for up, low in zip(KEYBOARD, KEYBOARD[1:]) for i, b in enumerate(low) for a in up[i : i + 2]}
_DATE = re.compile(r"(?:19|20)\d\d|\d{1,2}[-/.]?\d{1,2}[-/.]?(?:19|20)?\d\d|(?:19|20)\d\d[-/.]?\d{1,2}[-/.]?\d{1,2}")
_LONGEST_DATE = 10
#: Guesses for a date, for the start of a keyboard walk, and for a character by brute force.
DATE_COST, WALK_COST, CHARACTER_COST = math.log10(365 * 120), math.log10(47), 1.0
#: Each further piece multiplies the guesses, as the attacker tries orders of pieces too.
PIECE_COST = math.log10(2)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often all texts have it, for every lower-case word.

    Where a word is the value of a credential it doesn't count, or else each password
    made of letters would make itself an ordinary word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        found: Counter = Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                found.update(text.lower().split())
                for start, end in credentials(text):
                    if not text[start - 1 : start].strip() and not text[end : end + 1].strip():
                        found[text[start:end].lower()] -= 1
            if len(found) > COUNTED_WORDS:
                yield counted()
                found = Counter()
        yield counted()

    counted = docs.select(text_or_empty().alias("text")).mapInArrow(count, "word string, n long")
    counted = counted.where(F.col("word").rlike(rf"^\p{{L}}{{{WORD_LETTERS},}}$")).groupBy("word").agg(F.sum("n").alias("n"))
    counted = counted.where("n > 0").withColumn("frequency", F.floor(4 * F.log2("n")).cast("int"))
    return materialise(counted, "word_counts")


def word_ranks(docs: DataFrame, words: int = WORDS) -> dict[str, int]:
    """The most frequent words of all texts, lower-case, with their rank from 1 on."""
    return most_frequent(word_counts(docs), words)


def most_frequent(counted: DataFrame, words: int) -> dict[str, int]:
    """The first ``words`` words of :func:`word_counts` with their rank from 1 on."""
    # Sorting for the top rows takes that many from every task. Few words are frequent, so
    # the sizes of frequency classes first tell which words can be among them.
    least, so_far = 0, 0
    for row in counted.groupBy("frequency").count().orderBy(F.desc("frequency")).collect():
        least, so_far = row["frequency"], so_far + row["count"]
        if so_far >= words:
            break
    top = counted.where(F.col("frequency") >= least).orderBy(F.desc("n"), "word").limit(words).select("word")
    return {row["word"]: rank for rank, row in enumerate(top.collect(), 1)}


def credentials(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each value that a name of credentials is given in a text."""
    at = 0
    for sign in _ASSIGNED.finditer(text):
        if sign.start() < at:
            continue
        before = text[at : sign.start()].rstrip(" ")
        before = before[:-1] if before.endswith(("'", '"')) else before
        at = sign.end()
        name = _NOT_IN_NAMES.split((before.rsplit(None, 1) or [""])[-1])[-1]
        if CREDENTIAL.search(name) and (value := _VALUE.match(text, at)):
            at = value.end()
            yield value.span(1)


def _costs(value: str, ranks: dict[str, int], begin: int, most: float, longest: int) -> dict[int, float]:
    """The least cost of each place that pieces from ``begin`` on reach for less than ``most``."""
    n = len(value)
    best, ahead = {begin: 0.0}, [begin]
    while ahead:
        start = heappop(ahead)
        so_far = best[start] + (PIECE_COST if start else 0.0)

        def piece(end: int, cost: float, so_far: float = so_far) -> bool:
            if so_far + cost >= most:
                return False
            if end not in best:
                heappush(ahead, end)
            best[end] = min(best.get(end, math.inf), so_far + cost)
            return True

        if start < n:
            piece(start + 1, CHARACTER_COST, best[start])
        for end in range(start + WORD_LETTERS, min(n, start + longest) + 1):
            word = value[start:end].lower()
            if rank := ranks.get(word):
                piece(end, math.log10(rank + 1) + (value[start:end] != word) * PIECE_COST)
        for end in range(start + 4, min(n, start + _LONGEST_DATE) + 1):
            if _DATE.fullmatch(value, start, end):
                piece(end, DATE_COST)
        # A unit of one to four characters, repeated.
        for unit in range(1, 5):
            end = start + unit
            while end + unit <= n and value[end : end + unit] == value[start : start + unit]:
                end += unit
                if not piece(end, unit * CHARACTER_COST + math.log10((end - start) // unit)):
                    break
        end = start + 1
        while end < n and _walks(value[end - 1 : end + 1].lower()):
            end += 1
            if end - start >= 3 and not piece(end, WALK_COST + math.log10(2 * (end - start))):
                break
    return best


def _walks(pair: str) -> bool:
    """Whether two characters are side by side on the keyboard or in the alphabet."""
    return frozenset(pair) in _BESIDE or abs(ord(pair[-1]) - ord(pair[0])) == 1


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """The power of ten of the guesses that the cheapest segmentation of ``value`` takes.

    It is infinite from :data:`SECRET_COST` on.
    """
    return _costs(value, ranks, 0, SECRET_COST, max(map(len, ranks), default=0)).get(len(value), math.inf)


def rare_words(value: str, ranks: dict[str, int]) -> dict[str, float]:
    """Words outside ``ranks`` that could make ``value`` cheap, and what the rest of it costs."""
    n, longest = len(value), max(map(len, ranks), default=0)
    left = SECRET_COST - math.log10(WORDS + 1)
    after: dict[int, float] = {}
    found: dict[str, float] = {}
    for start, before in _costs(value, ranks, 0, left, longest).items():
        end = start
        while end < n and value[end].isalpha():
            end += 1
            if end - start < WORD_LETTERS:
                continue
            if end not in after:
                after[end] = _costs(value, ranks, end, left, longest).get(n, math.inf)
            if before + after[end] < left:
                word = value[start:end].lower()
                rest = before + after[end] + ((start > 0) + (value[start:end] != word)) * PIECE_COST
                found[word] = min(found.get(word, math.inf), rest)
    return found


def find_secrets(text: str, ranks: dict[str, int]) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets of a text in code points, end exclusive.

    Sorted by start, then in the order of :data:`PATTERNS`, with guessed passwords last.
    Within one kind findings don't overlap. A password is left out where known shapes
    cover all of it.
    """
    found = [
        (m.start(), i, m.end(), kind)
        for i, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    starts, ends = [], []
    for start, _, end, _ in sorted(found):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for start, end in credentials(text):
        value = text[start:end].rstrip(".,;)")
        end, known = start + len(value), bisect_right(starts, start)
        if not (known and end <= ends[known - 1]) and guess_cost(value, ranks) >= SECRET_COST:
            found.append((start, len(PATTERNS), end, GUESSED))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def scan_secrets(docs: DataFrame, ranks: dict[str, int] | None = None) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``(kind, start, end)``, for every document.

    Whole texts are read; NULL counts as the empty text and has none. Words are ranked by
    all texts of ``docs``, or by ``ranks`` alone if given. Other columns are ignored.
    """
    counted = word_counts(docs) if ranks is None else None
    ranks = most_frequent(counted, WORDS) if ranks is None else ranks
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    rare = pa.struct([("start", pa.int64()), ("word", pa.string()), ("rest", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            found = [find_secrets(t, ranks) for t in texts]
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secrets] for secrets in found]
            words = [
                [
                    {"start": start, "word": word, "rest": rest}
                    for kind, start, end in secrets
                    if kind == GUESSED
                    for word, rest in rare_words(text[start:end], ranks).items()
                ]
                for text, secrets in zip(texts, found)
            ]
            columns = [batch.column(0), pa.array(spans, pa.list_(span)), pa.array(words, pa.list_(rare))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "secrets", "rare"])

    schema = (
        "doc_id long, secrets array<struct<kind: string, start: long, end: long>>, "
        "rare array<struct<start: long, word: string, rest: double>>"
    )
    found = docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(scan, schema)
    return found.drop("rare") if counted is None else _without_rare_words(found, counted)


#: Levels of frequency between a number and twice that number.
FREQUENCY_LEVELS = 64


def _without_rare_words(found: DataFrame, counted: DataFrame) -> DataFrame:
    """``found`` without the guessed passwords that a word of the whole table makes cheap."""
    found = materialise(found.withColumn("row", F.monotonically_increasing_id()), "secrets")
    # A word ranks behind all that are about as frequent. Whatever the size of the corpus,
    # there are a few thousand such levels.
    counted = counted.withColumn("level", F.floor(F.log2("n") * FREQUENCY_LEVELS))
    ranked, rank = [], 0
    for level, words in sorted(map(tuple, counted.groupBy("level").count().collect()), reverse=True):
        rank += words
        ranked.append((level, math.log10(rank + 1)))
    costs = found.sparkSession.createDataFrame(ranked, "level long, cost double")
    cheap = (
        found.select("row", F.inline("rare"))
        .join(counted.select("word", "level"), "word")
        .join(F.broadcast(costs), "level")
        .where(F.col("rest") + F.col("cost") < SECRET_COST)
        .groupBy("row")
        .agg(F.collect_set("start").alias("cheap"))
    )
    is_cheap = lambda s: (s["kind"] == GUESSED) & F.array_contains("cheap", s["start"])
    secrets = F.when(F.col("cheap").isNull(), F.col("secrets")).otherwise(F.filter("secrets", lambda s: ~is_cheap(s)))
    return found.join(cheap, "row", "left").select("doc_id", secrets.alias("secrets"))
