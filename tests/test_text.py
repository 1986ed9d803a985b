"""JVM-style double printing, checked against a brute-force model built on repr()."""

from __future__ import annotations

import math
import random
import struct

from tarmac.functions.text import java_double_text


def jvm_text(v: float) -> str:
    """Shortest round-trip digits (Python's repr) laid out as the JVM prints doubles."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    mantissa, _, e = repr(abs(v)).partition("e")
    shift = int(e) if e else 0
    ip, _, fp = mantissa.partition(".")
    if ip.strip("0"):
        exp = len(ip.lstrip("0")) - 1 + shift
    else:
        exp = -(len(fp) - len(fp.lstrip("0"))) - 1 + shift
    digits = (ip + fp).lstrip("0").rstrip("0") or "0"
    if -3 <= exp < 7:
        if exp >= 0:
            padded = digits.ljust(exp + 1, "0")
            body = padded[: exp + 1] + "." + (padded[exp + 1 :] or "0")
        else:
            body = "0." + "0" * (-exp - 1) + digits
    else:
        body = digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)
    return ("-" if v < 0 else "") + body


FIXED = [
    (1e-4, "1.0E-4"), (0.001, "0.001"), (0.0692615399898, "0.0692615399898"), (1e7, "1.0E7"),
    (9999999.0, "9999999.0"), (12345678.9, "1.23456789E7"), (math.inf, "Infinity"), (-math.inf, "-Infinity"),
    (math.nan, "NaN"), (1e23, "1.0E23"), (0.1 + 0.2, "0.30000000000000004"), (100.0, "100.0"),
    (-0.5, "-0.5"), (0.0, "0.0"), (-0.0, "-0.0"), (0.00099999, "9.9999E-4"), (5e-324, "5.0E-324"),
]


def test_fixed_values(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(FIXED)], "i INT, d DOUBLE")
    got = {r["i"]: r["t"] for r in df.select("i", java_double_text("d").alias("t")).collect()}
    assert [got[i] for i in range(len(FIXED))] == [t for _, t in FIXED]


def test_random_ratios_match_model(spark):
    rng = random.Random(11)
    values = [rng.randint(1, 10**6) / rng.randint(1, 10**7) for _ in range(3000)]
    values += [-v for v in values[:300]]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in range(1000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, d DOUBLE")
    got = {r["i"]: r["t"] for r in df.select("i", java_double_text("d").alias("t")).collect()}
    ratio_part = len(values) - 1000
    assert all(got[i] == jvm_text(values[i]) for i in range(ratio_part))
    # Extreme bit patterns: every text reads back exactly; all but a handful have the
    # model's digits (ties between two shortest strings may round the other way).
    assert all(float(got[i]) == values[i] for i in range(ratio_part, len(values)))
    differing = sum(got[i] != jvm_text(values[i]) for i in range(ratio_part, len(values)))
    assert differing <= 3


def test_duckdb_statement_prints_like_the_model():
    import duckdb

    from tarmac.duckdb_sql import _jvm_text_views

    rng = random.Random(12)
    values = [v for v, _ in FIXED if not math.isnan(v)] + [rng.randint(1, 10**6) / rng.randint(1, 10**7) for _ in range(2000)]
    con = duckdb.connect()
    con.execute("CREATE TABLE src (i INTEGER, x DOUBLE)")
    con.executemany("INSERT INTO src VALUES (?, ?)", list(enumerate(values)))
    con.execute("INSERT INTO src VALUES (-1, 'NaN'::DOUBLE)")
    got = dict(con.sql("WITH " + _jvm_text_views("src", "txt").strip() + " SELECT i, jvm_text FROM txt").fetchall())
    assert got[-1] == "NaN"
    assert all(got[i] == jvm_text(v) for i, v in enumerate(values))
