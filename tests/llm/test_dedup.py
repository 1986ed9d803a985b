"""Deduplication operators against brute force."""

from __future__ import annotations

import hashlib
import math
import random

import xxhash
from pyspark.sql import functions as F

from tarmac.llm import exact_dedup, simhash, suffix_dedup
from tarmac.llm.components import connected_components
from tarmac.llm.suffix_merge import decode_run, front_code, merge_runs

from .conftest import prose, rows


def test_exact_groups(docs):
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs).collect()}
    texts = {r[0]: r[1] or "" for r in rows()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        same = [j for j, other in texts.items() if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_one_row_stays_for_each_text(odd_docs):
    kept = exact_dedup.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r.text or "" for r in odd_docs.collect()})
    assert kept.where("doc_id IS NULL").count() == 0


def test_maps_and_clashing_names_survive(spark):
    rows = [(i, t, {"a": i}, i) for i, t in enumerate(["x", "x", "y", None, ""])] + [(1, "x", {"b": 2}, 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _row map<string,long>, _hash long")
    kept = exact_dedup.drop_exact_duplicates(table)
    assert kept.columns == table.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, "x"), (2, "y"), (4, "")} and kept.count() == 3


def test_texts_of_unique_rows_stay_where_they_are(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2 if i < 20 else i}") for i in range(500)], "doc_id long, text string")
    kept = exact_dedup.drop_exact_duplicates(docs)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "Union" in plan
    hashes = docs.select(exact_dedup.spread_bit(F.col("text")).alias("h"))
    flagged = exact_dedup.flag_possible_repeats(hashes, hashes, "h")
    assert 20 <= flagged.where("_repeats").count() <= 22


def test_few_unique_rows_hit_a_filter_of_any_size():
    for repeated in (0, 10**3, 10**6, 10**8, 10**9):
        load = exact_dedup.HASHES * repeated / exact_dedup.filter_bits(repeated)
        assert (1 - math.exp(-load)) ** exact_dedup.HASHES < 0.05
    assert 10**11 / exact_dedup.SPREAD_BITS < 0.05


def test_an_id_on_several_texts_costs_none_of_them(spark):
    near = prose(11, 200)
    rows = [(1, near), (2, near + " more"), (2, prose(12, 200)), (None, near + " less"), (None, prose(13, 200)), (3, prose(12, 200) + " x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()}
    assert kept == {rows[0], rows[2], rows[4]}


def brute_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs):
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {r[0]: brute_fingerprint(r[1] or "") for r in rows()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert got == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == docs.columns


def test_all_pairs_within_the_distance_are_found(spark):
    draw = random.Random(5)
    base = [draw.getrandbits(64) for _ in range(60)]
    prints = {b ^ sum(1 << bit for bit in draw.sample(range(64), k)) for b in base for k in range(6)}
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {(r.a, r.b) for r in simhash.near_fingerprints(table).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}


def test_thresholds_cover_every_split_of_the_distance():
    for n in (100, 10**6, 10**9):
        together = simhash.np.full((64, 64), n / 4) + simhash.np.eye(64) * n / 4
        parts = simhash.plan_parts(n, together)
        assert sum(mask for mask, _ in parts) <= 2**64 - 1
        radius = [max(f.bit_count() for f in flips) for _, flips in parts]
        assert sum(r + 1 for r in radius) == simhash.MAX_BITS + 1


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def brute_passages(texts: dict[int, str]) -> dict[int, tuple]:
    first: dict[bytes, int] = {}
    out = {}
    for i in sorted(texts):
        text = texts[i].encode()
        gone = [False] * len(text)
        for p in range(len(text) - 49):
            if first.setdefault(text[p : p + 50], i) < i:
                gone[p : p + 50] = [True] * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[i] = (len(text), sum(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages(docs):
    got = {
        r.doc_id: (r.n_bytes, sum(e - s for s, e in zip(r.starts, r.ends)), r.kept_sha256)
        for r in suffix_dedup.remove_repeated_passages(docs).collect()
    }
    assert got == brute_passages({r[0]: r[1] or "" for r in rows()})


def test_passages_that_overlap_in_many_ways(spark):
    # Texts made up of few pieces, so that equal bytes stand before and behind many anchors.
    draw = random.Random(4)
    pieces = [prose(20 + i, 1 + i % 6) for i in range(12)] + ["ab" * 30, "a" * 60]
    texts = {i: "".join(draw.choices(pieces, k=draw.randint(1, 12))) for i in range(300)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5)
    got = {
        r.doc_id: (r.n_bytes, sum(e - s for s, e in zip(r.starts, r.ends)), r.kept_sha256)
        for r in suffix_dedup.remove_repeated_passages(docs).collect()
    }
    assert got == brute_passages(texts)


def test_texts_with_one_id_lose_only_their_own_passages(spark):
    shared, largest = prose(31, 30), 2**63 - 1
    rows = [
        (1, shared), (5, f"{shared} {prose(32, 40)}"), (5, prose(33, 90)), (5, prose(33, 90)),
        (5, f"{prose(33, 20)} {prose(34, 30)}"), (largest, f"{prose(35, 9)} {prose(33, 90)}"), (None, shared),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.kept.decode()) for r in suffix_dedup.remove_repeated_passages(docs, keep_bytes=True).collect())
    kept = [*rows[2:5], (0, shared), (1, shared), (5, f" {prose(32, 40)}"), (largest, f"{prose(35, 9)} ")]
    assert got == sorted(kept)


def test_passages_of_documents_without_id(odd_docs):
    got = suffix_dedup.remove_repeated_passages(odd_docs, keep_bytes=True).collect()
    assert len(got) == odd_docs.count()
    assert [r.starts for r in got if r.doc_id is None] == [[], []]


def test_merged_runs_are_sorted():
    draw = random.Random(2)
    runs = [sorted(prose(draw.randrange(20), 2).encode()[: draw.randint(0, 9)] for _ in range(n)) for n in (0, 1, 30, 55, 9)]
    merged = list(merge_runs([decode_run(*front_code(run)) for run in runs]))
    assert [s for s, _, _ in merged] == sorted(s for run in runs for s in run)
    assert list(merge_runs([])) == []


def test_empty_tables(no_docs):
    assert exact_dedup.duplicate_groups(no_docs).count() == 0
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0
    assert simhash.drop_near_duplicates(no_docs).count() == 0
    assert suffix_dedup.remove_repeated_passages(no_docs).count() == 0
