"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

from tarmac.llm import periodic

from .conftest import prose


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def repetitive_text(seed: int) -> str:
    """Invented words of a small vocabulary, with blocks that come again and again."""
    draw = random.Random(seed)
    words, kinds = [], draw.choice([1, 2, 3, 5, 50])
    for _ in range(draw.randint(0, 6)):
        block = [f"w{draw.randrange(kinds)}" for _ in range(draw.randint(1, 12))]
        words += (block * 60)[: draw.randint(1, 70)]
    return " ".join(words)


def test_runs_match_the_plain_search():
    texts = [repetitive_text(seed) for seed in range(600)]
    found = periodic.find_runs([t.encode() for t in texts])
    expected = [plain_runs(t.split()) for t in texts]
    assert found == expected
    assert sum(map(len, expected)) > 200


def test_documents_are_collapsed(spark, odd_docs, no_docs):
    looped = "start " + "one two  three\n" * 20 + "end"
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([(99, looped), (99, looped)], "doc_id long, text string"))
    rows = periodic.collapse_periodic_runs(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row.doc_id == 99:
            assert [tuple(r) for r in row.runs] == [(1, 60, 3)]
            assert row.collapsed == "start one two three end"
        else:
            assert row.runs == []
    texts = sorted(b" ".join((r.text or "").encode().split()).decode() for r in odd_docs.collect())
    assert texts == sorted(r.collapsed for r in rows if r.doc_id != 99)
    assert periodic.collapse_periodic_runs(no_docs).count() == 0


def test_a_very_long_loop():
    text = f"{prose(5, 50)} {'a b c d e ' * 40_000}"
    assert periodic.find_runs([text.encode()]) == [[(50, 200_000, 5)]]
