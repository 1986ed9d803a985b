"""Every report on a few flights, with rows worked out by hand."""

from __future__ import annotations

import math
import tempfile
from datetime import datetime

import pytest

from tarmac import jobs

from . import fixtures as fx
from .conftest import as_multiset

INF = math.inf


def flight(code, distance, delay, cancelled="0", year="2015", month="1", origin="X", dest="Y", after=()):
    fields = fx.flight_line(code, str(distance), str(delay), cancelled, year).split(",")
    fields[1], fields[7], fields[8] = month, origin, dest
    return ",".join([*fields, *after])


# Flight, airline and stored lines made up for the tests.
REPEATED = flight("AA", 100, 10)
FEBRUARY = [
    REPEATED,
    flight("AA", 100, 30, year="2014", month="2"),
    flight("AA", 100, 200, cancelled="1", after=["B"]),
    flight("AA", 100, -5, dest="Z"),
]
APRIL = [
    flight("BB", 200, 20, origin="Y", dest="X", after=["", "1", "2", "x", "4"]),
    flight("bb", 50, 5, origin="Y", dest="X"),
    REPEATED,
    "junk",
    "junk",
    flight("ZZ", 0, 7, month="2", origin="Y", dest="X"),
]
AIRLINES = ["AA,Alpha", "BB,Beta", "BB,Bravo", "DD,Dune", "ZZ,Zero"]
STORED = [
    (1, "kpi", "AA\t0.5"), (1, "kpi", "BB\tInfinity"), (2, "kpi", "AA\t0.25"), (2, "kpi", "CC\tbad"),
    (1, "joined", "Alpha\t0.5"), (1, "joined", "Aero\t0.5"), (2, "joined", "Beta\t0.1"),
]

AA = 50 / 300

EXPECTED = {
    "flight_measures": [(1, "AA", 10, 100), (2, "AA", 30, 100), (5, "BB", 20, 200), (6, "bb", 5, 50), (7, "AA", 10, 100), (10, "ZZ", 7, 0)],
    "carrier_flight_counts": [("AA", 5, 1, 4, 3), ("BB", 1, 0, 1, 1), ("bb", 1, 0, 1, 1), ("ZZ", 1, 0, 1, 1)],
    "rejected_flight_lines": [(8, "april.csv", "junk", "too_few_fields"), (9, "april.csv", "junk", "too_few_fields")],
    "rejection_summary": [("april.csv", "too_few_fields", 2, 1)],
    "ingest_reconciliation": [("february.csv", 4, 4, 0, 2), ("april.csv", 6, 4, 2, 4)],
    "duplicate_flight_lines": [(REPEATED, 2, 2, 1), ("junk", 2, 1, 8)],
    "duplicate_airline_codes": [("BB", 2, ("Beta", "Bravo"))],
    "code_spelling_variants": [("BB", ("BB", "bb"), 2)],
    "unmatched_flight_codes": [("bb", 1, 0.1)],
    "airlines_without_delays": [("DD", ("Dune",))],
    "zero_distance_carriers": [("ZZ", 1, 7, 0)],
    "overall_delay_kpi": [(6, 82, 550, 82 / 550)],
    "origin_airport_kpi": [("X", 3, AA), ("Y", 3, 32 / 250)],
    "route_delay_kpi": [("X", "Y", 3, AA), ("Y", "X", 3, 32 / 250)],
    "carrier_kpi_trend": [
        ("AA", 2014, 2, 1, 0.3, None, None), ("AA", 2015, 1, 2, 0.1, 0.3, 0.1 - 0.3), ("BB", 2015, 1, 1, 0.1, None, None),
        ("bb", 2015, 1, 1, 0.1, None, None), ("ZZ", 2015, 2, 1, INF, None, None),
    ],
    "cancellation_reasons": [("AA", "B", 1)],
    "delay_cause_minutes": [("AA", 1, None, None, None, None, None), ("BB", 1, 1, 2, None, 4, None)],
    "carrier_delay_distribution": [("AA", 3, 2, 1, 0, 0), ("BB", 1, 0, 1, 0, 0), ("bb", 1, 1, 0, 0, 0), ("ZZ", 1, 1, 0, 0, 0)],
    "airline_ranking_positions": [("Beta", 0.1, 1), ("Bravo", 0.1, 1), ("Alpha", AA, 3), ("Zero", INF, 4)],
    "airline_ranking_top10": [(1, "Beta", 0.1), (2, "Bravo", 0.1), (3, "Alpha", AA), (4, "Zero", INF)],
    "airline_ranking_by_year": [(2014, "Alpha", 0.3), (2015, "Alpha", 0.1), (2015, "Beta", 0.1), (2015, "Bravo", 0.1), (2015, "Zero", INF)],
    "airline_ranking_by_month": [
        (2014, 2, "Alpha", 0.3), (2015, 1, "Alpha", 0.1), (2015, 1, "Beta", 0.1), (2015, 1, "Bravo", 0.1), (2015, 2, "Zero", INF),
    ],
    "airline_ranking_by_origin": [("X", "Alpha", AA), ("Y", "Beta", 0.1), ("Y", "Bravo", 0.1), ("Y", "Zero", INF)],
    # The staged ranking keeps one name for each code and for each KPI: "bb" has none, and "" < "Bravo".
    "ranking_mode_comparison": [
        ("Alpha", 1, 1, 1, AA, AA, AA), ("Beta", 1, 1, 0, 0.1, 0.1, None), ("Bravo", 1, 1, 0, 0.1, 0.1, None),
        ("Zero", 1, 1, 1, INF, None, INF), ("Dune", 0, 0, 1, None, None, 0.0), ("", 0, 0, 1, None, None, 0.1),
    ],
    "stored_run_kpi_drift": [("AA", 2, 0.25, 0.5), ("BB", 1, None, None)],
    "stored_sort_stage": [(1, "Aero", 0.5), (2, "Beta", 0.1)],
    "stored_join_stage": [
        (1, "AA", "Alpha", 0.5), (1, "BB", "Bravo", INF), (1, "DD", "Dune", 0.0), (1, "ZZ", "Zero", 0.0),
        (2, "AA", "Alpha", 0.25), (2, "BB", "Bravo", 0.0), (2, "DD", "Dune", 0.0), (2, "ZZ", "Zero", 0.0),
    ],
}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="tarmac-reports-")
    delivered = [("february.csv", datetime(2015, 2, 1), t) for t in FEBRUARY] + [("april.csv", datetime(2015, 4, 30), t) for t in APRIL]
    lines = [(i, *row) for i, row in enumerate(delivered, 1)]
    spark.createDataFrame(lines, fx.FLIGHT_LINES_SCHEMA).write.parquet(f"{path}/flight_lines.parquet")
    fx.airline_lines(spark, AIRLINES).write.parquet(f"{path}/airline_lines.parquet")
    fx.kpi_lines(spark, STORED).write.parquet(f"{path}/kpi_lines.parquet")
    return path


@pytest.mark.parametrize("job", EXPECTED)
def test_report(spark, folder, job):
    assert as_multiset(getattr(jobs, job)(spark, folder).collect()) == as_multiset(EXPECTED[job])


def test_flight_filters(spark, folder):
    ids = lambda job: sorted(r.line_id for r in job(spark, folder).collect())
    assert ids(jobs.operated_flights) == [1, 2, 4, 5, 6, 7, 10]
    assert ids(jobs.delayed_flights) == [1, 2, 3, 5, 6, 7, 10]


def test_months_late(spark, folder):
    got = {r.line_id: r.months_late for r in jobs.late_flight_lines(spark, folder).collect()}
    assert got == {2: 12, 5: 3, 6: 3, 7: 3, 10: 2}
