from __future__ import annotations

import random

import pytest

from tests.conftest import spark

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, label int"


def prose(seed: int, words: int) -> str:
    """Made-up words; the same seed gives the same text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["an", "ter", "lo", "mi", "sha", "é"], k=draw.randint(1, 4))) for _ in range(words))


def rows() -> list[tuple]:
    """Documents made up for the tests: copies, near copies, shared passages, NULLs, empty
    and white texts, one very long text, and extra columns with names that operators use."""
    shared = prose(1, 40)
    texts = [
        "", None, "  \n\t ", "word", "word", prose(2, 300), prose(2, 300), prose(2, 300) + " end",
        f"{prose(3, 60)} {shared} {prose(4, 50)}", f"{prose(5, 30)} {shared}", f"{shared} {prose(6, 9)}",
        prose(7, 20_000), "a" * 120, "a" * 70, prose(8, 80), prose(9, 200), "it's 25 émigrés, \"quoted\"",
    ]
    sources = ["b", "a", None, "c"]
    return [(i * 7 % 17, t, "en", sources[i % 4], len(t or ""), "x", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The same with a repeated row and two documents without an id."""
    extra = [rows()[5], (None, "word", None, None, None, None, None), (None, prose(2, 300), None, None, None, None, None)]
    return spark.createDataFrame(rows() + extra, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
