"""Packing, token counts, mixing and fingerprints against plain versions."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import mixing, packing, sketches, wordpiece
from tarmac.llm.queries import tokenizer_file

from .conftest import prose, rows

WORDS = "word_bpe_49k.json"


def test_packed_sequences_hold_every_token(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORDS))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file(WORDS), keep_ids=True).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) and r.length == len(r.ids)
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows():
        ids = [x for _, _, part in sorted(pieces[i]) for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS


@pytest.mark.parametrize("text", ["it's don't 'SOME ,'s", "½ 12 Ⅷ x1y", "İstanbul ΟΔΟΣ ß", "<|endoftext|> \0", "a\x1cb\x85c　d"])
def test_ids_of_odd_texts(text):
    encoder = packing.TextEncoder(tokenizer_file(WORDS), packing.character_kinds())
    assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_plain_texts_need_no_second_tokenizer():
    encoder = packing.TextEncoder(tokenizer_file(WORDS), packing.character_kinds())
    encoder.encode("it's a plain text")
    assert "tokenizer" not in vars(encoder)
    encoder.encode("<|endoftext|>")
    assert "tokenizer" in vars(encoder)


def test_copies_are_numbered():
    # Neighbouring ids beyond 2**53 are equal as doubles, and a NULL id isn't a zero.
    ids = [0, 0, 2**60, 2**60 + 1, 2**60 + 1, None, None]
    keys = pa.table({"doc_id": pa.array(ids, pa.int64()), "piece": pa.array([0, 0, 0, 0, 0, 0, 0], pa.int32())})
    assert packing.copy_numbers(keys).tolist() == [0, 1, 0, 0, 1, 0, 1]
    assert packing.copy_numbers(keys[:0]).tolist() == []


def test_greedy_token_counts(docs):
    vocabulary = set(wordpiece.byte_level_vocabulary(tokenizer_file("byte_bpe_50k.json")))

    def greedy(word: bytes) -> int:
        tokens = 0
        while word:
            word = word[next(n for n in range(len(word), 0, -1) if word[:n] in vocabulary) :]
            tokens += 1
        return tokens

    got = {r.doc_id: (r.n_words, r.n_tokens) for r in wordpiece.token_counts(docs, tokenizer_file("byte_bpe_50k.json")).collect()}
    words = {i: (text or "").encode().split() for i, text, *_ in rows()}
    assert got == {i: (len(w), sum(greedy(b" " + x) for x in w)) for i, w in words.items()}


def test_counting_stops_where_greedy_matching_is_stuck():
    counter = wordpiece.LongestMatchCounter([b"a", b"abcd", b"b", b"bc"])
    assert [counter.count(w) for w in (b"abcd", b"abc", b"aab", b"abx", b"")] == [1, 2, 3, 1, 0]


def test_mix_meets_its_targets(docs):
    got = mixing.mix_documents(docs).collect()
    size = {i: len((text or "").encode().split()) for i, text, *_ in rows()}
    assert {r.doc_id: r.size for r in got} == size
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    targets = {r.source: r.target for r in got}
    assert taken == {s: round(t) for s, t in targets.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixing.mix_documents(docs.repartition(5)).collect()), key=repr)


def test_targets_by_hand(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 400), (None, 500)], "source string, source_size long")
    # 3000 words by 5, 2, 1, 5: "a" stops at 200, the rest shares 2800 by 2, 1, 5, where
    # the last would get 1750 and stops at 1000, and 1800 go by 2 and 1.
    targets = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert targets == pytest.approx({"a": 200, "b": 1200, "c": 600, None: 1000})


def test_edited_texts_and_likeness(docs):
    got = {r.doc_id: r for r in sketches.edit_likeness(docs).collect()}
    ordered = sorted(((i, t or "") for i, t, *_ in rows()), reverse=True)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        third = len(text) // 3
        assert got[i].edited_text == text[: len(text) - third] + following[:third]
        assert got[i].n_chars == len(text) and 0 <= got[i].near_edited <= 1
        assert (got[i].near_next == 1.0) >= (text == following)
    by_text = defaultdict(set)
    for i, text in ordered:
        by_text[hashlib.md5(text.encode()).digest()].add(tuple(got[i].hashes))
    assert all(len(prints) == 1 for prints in by_text.values())


def test_empty_tables_and_missing_ids(no_docs, odd_docs):
    for made in (
        lambda d: packing.pack_documents(d, tokenizer_file(WORDS)).where("piece = 0"),
        lambda d: wordpiece.token_counts(d, tokenizer_file("byte_bpe_50k.json")),
        mixing.mix_documents,
        sketches.edit_likeness,
    ):
        assert made(no_docs).count() == 0
        assert made(odd_docs).count() == odd_docs.count()
    assert mixing.repeat_to_mix(no_docs).count() == 0
    assert mixing.repeat_to_mix(odd_docs).columns == odd_docs.columns


def shingles(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def compared(spark, pairs: list[tuple[str, str]]) -> list:
    table = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
    table = table.select("i", "a", "b", a.alias("x"), b.alias("y"))
    x, y = F.col("x"), F.col("y")
    found = {"like": sketches.likeness(x, y), "within": sketches.containment(x, y), "merged": sketches.merge(x, y)}
    return table.withColumns(found).orderBy("i").collect()


def test_short_texts_are_compared_exactly(spark):
    pairs = [(prose(i, 5), prose(i, 5) + " more") for i in range(30)] + [(prose(i, 9), prose(i, 12) + " " + prose(i, 3)) for i in range(30)]
    for (a, b), found in zip(pairs, compared(spark, pairs)):
        a, b = shingles(a), shingles(b)
        assert found.like == pytest.approx(len(a & b) / len(a | b))
        assert found.within == pytest.approx(len(a & b) / len(a))


def test_a_short_text_is_found_in_a_long_one(spark):
    pairs = []
    for i in range(40):
        short, long = prose(i, 24), prose(1000 + i, 3000)
        pairs += [(short, f"{long} {short} {prose(i, 1000)}"), (short, long)]
    found = [row.within for row in compared(spark, pairs)]
    assert {x for x in found[::2] if x is not None} == {1.0} and {x for x in found[1::2] if x is not None} == {0.0}
    assert sum(x is None for x in found) < len(found) / 4


def test_containment_of_long_texts(spark):
    pairs = [(f"{prose(i, 800)} {prose(50 + i, 800)}", f"{prose(100 + i, 3000)} {prose(i, 800)}") for i in range(12)]
    found = [row.within for row in compared(spark, pairs)]
    assert np.mean(found) == pytest.approx(0.5, abs=0.05)


def test_merged_sketches_are_those_of_all_shingles(spark):
    # The second text goes on where the first one ends, so that joining them adds no shingle.
    for first, second in [(9, 12), (30, 60), (500, 2000)]:
        words = prose(first, first + second).split()
        a, b = " ".join(words[:first]), " ".join(words[first - 4 :])
        (found,) = compared(spark, [(a, b)])
        (whole,) = compared(spark, [(" ".join(words), "")])
        assert found.merged == whole.x


@pytest.mark.parametrize("ids", ["id", "id * id * id", "IF(id = 7, 1000000000000000, id)", "IF(id % 3 = 0, NULL, id)", "IF(id % 3 = 0, 5, id)"])
def test_groups_of_neighbours_are_even(spark, monkeypatch, ids):
    monkeypatch.setattr(sketches, "GROUP_ROWS", 50)
    docs = spark.range(4000).selectExpr(f"{ids} AS doc_id", "concat('text ', id) AS text")
    key = sketches._order_key(F.col("doc_id"), F.col("text"))
    ends = sketches._group_ends(docs.select(key.alias("_key")))
    sizes = [r["count"] for r in docs.groupBy(sketches._group_of(key, ends)).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 4 * 50
    rows = sketches.with_next_document(docs).collect()
    assert len(rows) == 4000 and sorted(r.next.text for r in rows) == sorted(r.text for r in rows)
    if "NULL" not in ids and "5" not in ids:
        ordered = sorted((r.doc_id, r.text) for r in docs.collect())
        assert {(r.doc_id, r.next.text) for r in rows} == {(i, ordered[n - 1][1]) for n, (i, _) in enumerate(ordered)}


def test_few_sequences_and_no_copies_in_one(spark):
    docs = spark.createDataFrame([(i, prose(i, 30 + 37 * i % 900)) for i in range(300)] * 3, "doc_id long, text string")
    found = packing.pack_documents(docs, tokenizer_file(WORDS)).collect()
    least = -(-sum(r.length for r in found) // packing.SEQUENCE_TOKENS)
    assert least <= len({r.sequence_id for r in found}) <= least + 3
    assert len({(r.sequence_id, r.doc_id, r.piece) for r in found}) == len(found)
