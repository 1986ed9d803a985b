"""Reports on what lies behind the ranking, worked out by hand on invented flights."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.operators.ordering import count_below, with_position, with_rank
from tarmac.plans import connections, current, history, late_risk, routes
from tarmac.sources import flights as fl
from tarmac.sources.airlines import ingest_airlines
from tarmac.sources.tables import FLIGHT_LINES_SCHEMA
from tarmac.workspace import fresh_dir

from .conftest import data_dir
from .fixtures import airline_lines


def line(**fields: object) -> str:
    """A line of 31 fields; ``f5="x"`` sets field 5, and distance, flag and date have defaults."""
    values = {0: 2015, 1: 3, 2: 1, 4: "AA", 7: "X", 8: "Y", 17: 100, 22: 10, 24: 0}
    values |= {int(name[1:]): value for name, value in fields.items()}
    return ",".join(str(values.get(i, "")) for i in range(31))


def lines_of(spark, rows):
    """``rows`` as ``(arrived_at, line)``; ids follow their order."""
    return spark.createDataFrame([(i, f"file_{at:%Y_%m}", at, text) for i, (at, text) in enumerate(rows)], FLIGHT_LINES_SCHEMA)


def flights_of(spark, rows):
    return fl.accepted_flights(fl.parse_flight_lines(lines_of(spark, rows)))


JAN, FEB, MAR = datetime(2015, 1, 9), datetime(2015, 2, 28, 23, 59), datetime(2015, 3, 1)


def test_history_carries_codes_over_months_without_flights(spark):
    rows = [
        (JAN, line(f4="AA", f22=10)),
        (JAN, line(f4="BB", f22=20)),
        (FEB, line(f4="BB", f22=60)),
        (MAR, "not a flight"),
        (datetime(2015, 5, 1), line(f4="AA", f22=90)),
    ]
    names = ingest_airlines(airline_lines(spark))
    found = history.airline_ranking_history(lines_of(spark, rows), flights_of(spark, rows), names)
    jan, feb, mar, may = (date(2015, m, 1) for m in (1, 2, 3, 5))
    assert sorted(map(tuple, found.collect())) == [
        (jan, "Alpha Air", 0.1, 1), (jan, "Beta Air", 0.2, 2),
        (feb, "Alpha Air", 0.1, 1), (feb, "Beta Air", 0.4, 2),
        (mar, "Alpha Air", 0.1, 1), (mar, "Beta Air", 0.4, 2),
        (may, "Alpha Air", 0.5, 2), (may, "Beta Air", 0.4, 1),
    ]


def test_the_last_month_of_history_is_todays_ranking(spark):
    d = data_dir("sf0.01")
    past = jobs.airline_ranking_history(spark, d)
    last = past.where(F.col("as_of_month") == past.agg(F.max("as_of_month")).first()[0])
    assert sorted(last.select("airline", "kpi").collect()) == sorted(jobs.airline_ranking(spark, d).collect())


def test_difficult_routes_are_allowed_for(spark):
    rows = [
        (JAN, line(f4="AA", f22=10)), (JAN, line(f4="BB", f22=30)),  # norm of X to Y: 20
        (JAN, line(f4="CC", f7="Y", f8="X", f22=77)), (JAN, line(f4="CC", f7="Y", f8="X", f22=50)),
        (JAN, line(f4="XX", f7="", f22=40)), (JAN, line(f4="BB", f7="", f22=20)),  # norm: 30
        (JAN, line(f4="BB", f22=500, f24=1)), (JAN, line(f4="BB", f22=-5)),
    ]
    found = routes.route_adjusted_airline_ranking(flights_of(spark, rows), ingest_airlines(airline_lines(spark)))
    assert [tuple(r) for r in found.collect()] == [
        ("AA", "Alpha Air", 10, 20.0, 0.5),
        ("BB", "Beta Air", 50, 50.0, 1.0),
        ("CC", "Cedar Air", 127, 127.0, 1.0),
    ]


def test_padding_follows_the_schedule_alone(spark):
    rows = [(JAN, line(f4=code, f0=year, f14=planned, f15=took)) for code, year, planned, took in
            [("AA", 2015, 100, 80), ("AA", 2015, 110, 90), ("BB", 2015, 100, 95), ("BB", 2016, 100, 110), ("BB", 2016, 0, 1), ("BB", 2016, 90, "")]]
    found = {(r.iata_code, r.year): (r.flights, r.padding) for r in routes.schedule_padding(flights_of(spark, rows)).collect()}
    assert found == {("AA", 2015): (2, 12.5), ("BB", 2015): (1, 7.5), ("BB", 2016): (1, 7.5)}


def test_connections_across_midnight(spark):
    def flight(origin, dest, departs, arrives="", left_late=0, came_late=0, day=1, code="AA"):
        return JAN, line(f2=day, f4=code, f7=origin, f8=dest, f9=departs, f11=left_late, f20=arrives, f22=came_late)

    rows = [
        flight("A", "HUB", "2200", "2330", came_late=20),
        flight("HUB", "B", "0000", day=2),  # 30 minutes: missed by 20
        flight("HUB", "B", "0230", day=2),  # 180 minutes
        flight("HUB", "B", "0231", day=2),
        flight("HUB", "A", "0100", day=2),  # goes back
        flight("HUB", "C", "2359", left_late=60),  # 29 minutes
        flight("A", "HUB", "2300", "0010", code="BB"),  # arrives the next day
        flight("HUB", "D", "0045", left_late=-10, day=2),  # leaves early: missed from BB only
        flight("HUB", "E", "2575", day=2), flight("", "F", "0045", day=2), flight("HUB", "F", "0045", left_late="", day=2),
        flight("A", "HUB", "2200", "2330", came_late=""), flight("A", "HUB", "2200", "2330", day=31, came_late="x"),
    ]
    found = connections.missed_connections(flights_of(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [("HUB", "AA", 3, 1), ("HUB", "BB", 3, 1)]


def test_current_flights_merge_in_any_order(spark):
    first = [(JAN, line(f5=1, f22=10)), (JAN, line(f5=1, f22=11)), (JAN, line(f5=2, f22=5, f24=1, f25='"B"')), (JAN, line(f1=2, f2=30))]
    second = [(FEB, line(f5=1, f22=50, f26=30, f27="x")), (FEB, line(f5=3, f0="0"))]
    every = lines_of(spark, first + second)

    def table(*batches):
        stored = None
        for batch in batches:
            out = fresh_dir(spark, "current_flights_test")
            current.write_current_flights(fl.accepted_flights(fl.parse_flight_lines(every.where(batch))), out, stored)
            stored = current.read_current_flights(spark, out)
        return sorted(stored.collect()), out

    at_once, out = table("true")
    assert [(r.flight_number, r.arrival_delay, r.versions, r.cancel_reason, r.system_delay, r.security_delay, r.line_id) for r in at_once] == [
        ("1", 50, 3, None, 30, None, 4), ("2", 5, 1, "B", None, None, 2)]
    assert at_once[0].flight_date == date(2015, 3, 1)
    assert sorted(r.line_id for r in current.read_undated_lines(spark, out).collect()) == [3, 5]
    assert table("line_id < 4", "line_id >= 4")[0] == table("line_id >= 4", "line_id < 4")[0] == at_once


def test_late_risk_is_learned_stored_and_applied(spark):
    d = data_dir("sf0.01")
    flights, path = jobs.flights(spark, d), fresh_dir(spark, "late_risk_test")
    late_risk.learn_late_risk(flights, 2016, path)
    scored = late_risk.late_arrival_risk(spark, flights, 2016, path)
    assert scored.count() == flights.where("year = 2016 AND NOT cancelled").count()
    share = flights.where("year BETWEEN 1 AND 2015 AND NOT cancelled").agg(F.avg((F.col("arrival_delay") >= 15).cast("int"))).first()[0]
    outcome, risk = F.col("arrived_late").cast("int"), F.col("late_risk")
    errors = scored.where("arrived_late IS NOT NULL").agg(F.avg((outcome - risk) ** 2), F.avg((outcome - share) ** 2)).first()
    assert errors[0] <= 0.5 * errors[1]
    assert scored.where("late_risk IS NULL OR NOT late_risk BETWEEN 0 AND 1").count() == 0


def test_late_risk_uses_what_is_known_at_take_off(spark):
    past = [(JAN, line(f0=2014, f11=m, f12=10, f14=60, f17=300, f22=m)) for m in range(60)]
    now = [
        line(f0=2016, f11=50, f12=10, f14=60, f17=300, f22=0),
        line(f0=2016, f11=50, f12=10, f14=60, f17=300, f22=90, f15=1, f16=2, f18=3, f19=4, f21=5, f23=1, f30=6),
        line(f0=2016, f11=50, f22=""), line(f0=2016, f11="late", f17=-1), line(f0=2016, f24=1),
    ]
    flights, path = flights_of(spark, past + [(MAR, text) for text in now]), fresh_dir(spark, "late_risk_test")
    late_risk.learn_late_risk(flights, 2016, path)
    a, b, only_departure, nothing = sorted(late_risk.late_arrival_risk(spark, flights, 2016, path).collect())
    assert a.late_risk == b.late_risk > 0.75 and (a.arrived_late, b.arrived_late) == (False, True)
    assert only_departure.late_risk > 0.75 and only_departure.arrived_late is None
    assert nothing.late_risk == pytest.approx(0.75)
    empty = fresh_dir(spark, "late_risk_test")
    late_risk.learn_late_risk(flights, 2014, empty)
    assert {r.late_risk for r in late_risk.late_arrival_risk(spark, flights, 2016, empty).collect()} == {None}


def test_rank_numbers_over_many_bands(spark):
    draw = random.Random(2)
    values = [None, math.inf, math.inf, -3.0, *(round(draw.gauss(0, 1), 2) for _ in range(3000))]
    rows = [(f"n{i}", v) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "airline string, kpi double").repartition(7)
    key = lambda v: (v is not None, v or 0.0)
    ordered = sorted(rows, key=lambda r: (key(r[1]), r[0]))
    assert [r.rank for r in with_rank(table).collect()] == [1 + sum(key(o) < key(v) for o in values) for _, v in ordered]
    assert [r.airline for r in with_position(table).orderBy("position").collect()] == [a for a, _ in ordered]
    below = count_below(table.withColumn("than", F.col("kpi") / 2), "kpi", "than", "n").collect()
    known = [v for v in values if v is not None]
    assert {r.airline: r.n for r in below} == {a: 0 if v is None else sum(o < v / 2 for o in known) for a, v in rows}
