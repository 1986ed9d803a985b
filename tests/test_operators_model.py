"""Collapse, tie and merge operators against plain-Python versions on random tables.

The tables are random and made up for the test; they include NaN, infinities,
negative and zero KPIs, empty names and repeated rows.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tarmac.operators.aggregates import coalesce_by_key, collapse_ties, merge_totals
from tarmac.operators.joins import attach_names_outer, collapse_kpis, collapse_names

from .conftest import as_multiset

CODES = ["AA", "aa", "AA ", "", "ZZ", "Ü1"]
NAMES = ["", "", "Alpha", "alpha", "Beta Air", "Ω Air", "Zed"]
KPIS = [0.0, 0.0, 1.5, -2.0, math.inf, -math.inf, math.nan, 0.25, 1e-4]


def spark_key(v: float):
    """Spark's double order: NaN above everything, including +Infinity."""
    return (1, 0.0) if math.isnan(v) else (0, v)


def binary(s: str) -> bytes:
    return s.encode("utf-8")


def test_coalesce_by_key_matches_model(spark):
    rng = random.Random(3)
    rows = [(rng.choice(CODES), rng.choice(NAMES), rng.choice(KPIS)) for _ in range(400)]
    df = spark.createDataFrame(rows, "iata_code STRING, airline STRING, kpi DOUBLE")
    got = as_multiset(coalesce_by_key(df, "iata_code", {"airline": "", "kpi": 0.0}).collect())
    want = []
    for code in {r[0] for r in rows}:
        names = [r[1] for r in rows if r[0] == code and r[1] != ""]
        kpis = [r[2] for r in rows if r[0] == code and r[2] != 0.0]
        want.append((code, max(names, key=binary) if names else "", max(kpis, key=spark_key) if kpis else 0.0))
    assert got == as_multiset(want)


def test_collapse_ties_matches_model(spark):
    rng = random.Random(4)
    rows = [(rng.choice(NAMES), rng.choice(KPIS)) for _ in range(300)]
    df = spark.createDataFrame(rows, "airline STRING, kpi DOUBLE")
    got = as_multiset(collapse_ties(df).collect())
    groups: dict = {}
    for name, kpi in rows:
        key = "nan" if math.isnan(kpi) else kpi
        groups.setdefault(key, []).append(name)
    want = [(min(names, key=binary), math.nan if key == "nan" else key) for key, names in groups.items()]
    assert got == as_multiset(want)


def test_outer_join_fills_only_missing_sides(spark):
    rng = random.Random(5)
    kpis = spark.createDataFrame(
        [(c, rng.choice(KPIS)) for c in ["AA", "BB", "CC", ""]], "iata_code STRING, kpi DOUBLE"
    )
    names = spark.createDataFrame(
        [(c, rng.choice(NAMES)) for c in ["BB", "CC", "DD", "DD", ""]], "iata_code STRING, airline STRING"
    )
    got = {r["iata_code"]: (r["airline"], r["kpi"]) for r in attach_names_outer(collapse_kpis(kpis), collapse_names(names)).collect()}
    k = {r[0]: r[1] for r in collapse_kpis(kpis).collect()}
    n = {r[0]: r[1] for r in collapse_names(names).collect()}
    assert set(got) == set(k) | set(n)
    for code, (name, kpi) in got.items():
        assert name == n.get(code, "")
        want = k.get(code, 0.0)
        assert (math.isnan(kpi) and math.isnan(want)) or kpi == want


def test_merge_totals_in_any_split(spark):
    rng = random.Random(6)
    rows = [(rng.choice(CODES), rng.randint(-5, 10**9), rng.randint(-5, 10**9)) for _ in range(300)]
    schema = "iata_code STRING, total_delay BIGINT, total_distance BIGINT"
    parts = [spark.createDataFrame(rows[i::3], schema) for i in range(3)]
    got = as_multiset(merge_totals(*parts).collect())
    want = {}
    for code, d, dist in rows:
        a, b = want.get(code, (0, 0))
        want[code] = (a + d, b + dist)
    assert got == as_multiset([(c, a, b) for c, (a, b) in want.items()])
    assert as_multiset(merge_totals(merge_totals(parts[0], parts[1]), parts[2]).collect()) == got
