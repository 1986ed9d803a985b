"""Results stay exact when one code holds a third of the rows and one line text repeats
thousands of times. The lines are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tarmac.operators.aggregates import carrier_totals
from tarmac.plans import diagnostics
from tarmac.sources import flights as fl

from . import fixtures as fx


def skewed_lines(seed: int = 9) -> list[str]:
    rng = random.Random(seed)
    hot_repeat = fx.flight_line("HOT", "300", "12")
    lines = [hot_repeat] * 4000
    lines += [fx.flight_line("HOT", str(rng.randint(1, 3000)), str(rng.randint(-30, 200))) for _ in range(6000)]
    lines += [fx.flight_line(f"C{rng.randint(0, 199):03d}", str(rng.randint(1, 3000)), str(rng.randint(-30, 200)))
              for _ in range(20000)]
    rng.shuffle(lines)
    return lines


def test_hot_code_and_repeated_text(spark):
    lines = skewed_lines()
    df = fx.flight_lines(spark, lines).repartition(16)
    totals = {r["iata_code"]: (r["total_delay"], r["total_distance"]) for r in carrier_totals(fl.ingest_flights(df)).collect()}
    want = defaultdict(lambda: [0, 0])
    for line in lines:
        f = line.split(",")
        if int(f[22]) > 0:
            want[f[4]][0] += int(f[22])
            want[f[4]][1] += int(f[17])
    assert totals == {k: tuple(v) for k, v in want.items()}
    dups = {r["line"]: r["copies"] for r in diagnostics.duplicate_flight_lines(df).collect()}
    counts = Counter(lines)
    assert dups == {t: n for t, n in counts.items() if n >= 2}
