"""The language model against exact counts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tarmac.llm import language_model as lm
from tarmac.llm.word_hashes import END, word_hashes

from .conftest import rows


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def exact_scores(train: list[str | None], text: str | None) -> tuple[int, int, float, float]:
    words, pairs = Counter(), Counter()
    for t in train:
        words.update(tokens(t))
        pairs.update(zip([None, *tokens(t)], tokens(t)))
    n, own = sum(words.values()), tokens(text)
    share = {w: (words[w] + 0.5) / (n + 0.5 * (len(words) + 1)) for w in own}
    with_history = [(pairs[h, w] + lm.PRIOR * share[w]) / (words[h] + lm.PRIOR) for h, w in zip([None, *own], own)]
    return len(own), sum(words[w] > 0 for w in own), sum(math.log10(share[w]) for w in own), sum(map(math.log10, with_history))


def test_scores_match_exact_counts(odd_docs, spark):
    train = [r[1] for r in rows() if r[0] % 3]
    model = lm.fit_language_model(odd_docs.where("doc_id % 3 != 0").dropDuplicates(["doc_id"]))
    scored = lm.score_texts(odd_docs, model).collect()
    expected = Counter((r.doc_id, *(round(x, 3) for x in exact_scores(train, r.text)[:3])) for r in odd_docs.collect())
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.word_log10, 3)) for r in scored) == expected
    assert {r.train_tokens for r in scored} == {sum(len(tokens(t)) for t in train)}
    texts = {r[0]: r[1] for r in rows()}
    for r in scored:
        if r.doc_id is not None:
            exact = exact_scores(train, texts[r.doc_id])[3]
            # Counts are rounded within a third, and a few unseen pairs count as seen once.
            assert r.log10 == pytest.approx(exact, abs=0.02 * r.n_tokens + 0.01)


def test_blocks_add_up(odd_docs, monkeypatch):
    monkeypatch.setattr(lm, "PART_CHARS", 20_000)
    model = lm.fit_language_model(odd_docs)
    assert model.count() > 4
    whole = lm.score_texts(odd_docs, model)
    in_blocks = lm.score_texts(odd_docs, model, block_bytes=15_000)

    def rounded(df):
        return Counter(tuple(round(x, 6) if x is not None else x for x in row) for row in df.collect())

    assert len(lm._blocks(model, model.first().bits, 15_000)) > 1
    assert rounded(whole) == rounded(in_blocks)


def test_nothing_to_learn_from_or_to_score(docs, no_docs):
    assert {r.log10 for r in lm.score_texts(docs, lm.fit_language_model(no_docs)).collect()} == {0.0}
    assert lm.score_texts(no_docs, lm.fit_language_model(docs)).count() == 0


def test_the_filter_rounds_counts_and_seldom_invents_pairs():
    draw = np.random.default_rng(4)
    pairs, counts = draw.integers(0, 1 << 63, 40_000).astype(np.uint64), draw.zipf(1.7, 40_000).clip(max=10**6)
    bits = lm.build_filter(pairs, counts)
    block = {"filter": bits, "bits": np.array([8 * len(bits)], np.uint64), "starts": np.zeros(1, np.uint64)}
    found = lm._pair_counts(block, pairs, np.zeros(len(pairs), np.int64))
    assert (found >= counts / 1.5).all()
    assert (found > counts * 1.5).mean() < 0.02
    others = lm._pair_counts(block, pairs + np.uint64(1), np.zeros(len(pairs), np.int64))
    assert (others > 0).mean() < 0.01


def test_frequent_pairs_need_few_probes_and_keep_their_counts(monkeypatch, spark):
    # Texts made up for the test: two frequent pairs, one text without words and one that is NULL.
    texts = ["red blue"] * 50 + ["red", "green red blue", "", None]
    model = lm.fit_language_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    block = lm._block(model.toArrow(), 0)
    pairs = np.unique(lm._pairs(word_hashes([b"red blue", b"green red", b"blue green"])[0]))
    probed, positions = [], lm._positions

    def noted(pairs, level, bits):
        probed.append(len(pairs))
        return positions(pairs, level, bits)

    monkeypatch.setattr(lm, "_positions", noted)
    by_filter = lm._pair_counts(block, pairs, np.zeros(len(pairs), np.int64))
    all_probes = sum(probed)
    probed.clear()
    known = lm._found(block["frequent"], block["frequent_levels"], pairs)
    assert lm._pair_counts(block, pairs, np.zeros(len(pairs), np.int64), known).tolist() == by_filter.tolist()
    assert (known > 0).sum() == 3 and sum(probed) < all_probes / 2


def test_word_counts_take_few_bytes_and_stay_exact(monkeypatch, spark):
    monkeypatch.setattr(lm, "PART_CHARS", 10_000)
    # Texts made up for the test: counts that need one, two and four bytes.
    texts = ["red " * 70_000, "green " * 300, "blue", "", None]
    model = lm.fit_language_model(spark.createDataFrame([(t,) for t in texts], "text string")).toArrow()
    sizes = {len(c) * 8 // len(w) for w, c in zip(*(model.column(x).to_pylist() for x in ("words", "word_counts")))}
    assert sizes == {1, 2, 4}
    block = lm._block(model, 0)
    wanted = word_hashes([b"red green blue grey"])[0]
    assert lm._found(block["words"], block["word_counts"], wanted).tolist() == [70_000, 300, 1, 0, 5]


def test_equal_words_have_equal_hashes():
    hashes, starts = word_hashes([b"one two one", b"", b" two\x0bone \xc3\xa9 "])
    assert starts.tolist() == [0, 4, 5]
    one, two = hashes[0], hashes[1]
    assert hashes[[2, 6]].tolist() == [one, one] and hashes[5] == two and one != two
    assert hashes[[3, 4, 8]].tolist() == [END] * 3
