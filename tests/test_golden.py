"""Hand-derived results on the golden fixture and single-case inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators.aggregates import carrier_kpi, carrier_totals, coalesce_by_key
from tarmac.operators.joins import stack_sources
from tarmac.plans import ranking
from tarmac.sources import airlines as air
from tarmac.sources import flights as fl
from tarmac.sources import kpi_lines as kl

from . import fixtures as fx

INF = math.inf


@pytest.fixture(scope="module")
def golden(spark):
    lines = fx.flight_lines(spark)
    flights = fl.accepted_flights(fl.parse_flight_lines(lines))
    return lines, flights, fx.airline_lines(spark)


def test_every_line_accepted_or_rejected_with_its_reason(spark, golden):
    lines, _, _ = golden
    parsed = fl.parse_flight_lines(lines).orderBy("line_id").select("reason").collect()
    assert [r["reason"] for r in parsed] == [o for _, o in fx.FLIGHT_TEXT]
    assert fl.ingest_flights(lines).count() == 16
    assert fl.rejected_flight_lines(lines).count() == 7


def test_quoted_comma_shifts_fields_and_quotes_vanish(spark, golden):
    lines, _, _ = golden
    rows = {r["line_id"]: r for r in fl.ingest_flights(lines).collect()}
    assert rows[9]["iata_code"] == "BB" and rows[9]["distance"] == 200 and rows[9]["year"] == 2015
    assert (rows[13]["distance"], rows[13]["arrival_delay"]) == (0, 0)
    assert (rows[12]["year"], rows[12]["distance"], rows[12]["arrival_delay"], rows[12]["cancelled"]) == (0, 0, 25, False)
    assert rows[8]["cancelled"] is True


def test_totals_and_kpis(spark, golden):
    _, flights, _ = golden
    totals = {r["iata_code"]: (r["total_delay"], r["total_distance"]) for r in carrier_totals(flights).collect()}
    assert totals == {"AA": (40, 400), "BB": (20, 200), "CC": (75, 1000), "XX": (50, 100), "ZZ": (7, 0)}
    inf = {r["iata_code"]: r["kpi"] for r in carrier_kpi(flights, "infinity").collect()}
    assert inf == {"AA": 0.1, "BB": 0.1, "CC": 0.075, "XX": 0.5, "ZZ": INF}
    null = {r["iata_code"]: r["kpi"] for r in carrier_kpi(flights, "null").collect()}
    assert null["ZZ"] is None and null["CC"] == 0.075


def test_three_rankings_in_order(spark, golden):
    _, flights, airline_lines = golden
    airlines = air.ingest_airlines(airline_lines)
    q1 = [tuple(r) for r in ranking.airline_ranking(flights, airlines).collect()]
    assert q1 == [("Cedar Air", 0.075), ("Alpha Air", 0.1), ("Beta Air", 0.1), ("Zero Air", INF)]
    q2 = [tuple(r) for r in ranking.airline_ranking_sql(spark, flights, airlines).collect()]
    assert q2 == [("Zero Air", None), ("Cedar Air", 0.075), ("Alpha Air", 0.1), ("Beta Air", 0.1)]
    quoted = air.ingest_airlines_quoted(airline_lines)
    q3 = [tuple(r) for r in ranking.staged_ranking(flights, quoted).collect()]
    assert q3 == [("Dune Air", 0.0), ("Cedar Air", 0.075), ("Alpha Air", 0.1), ("", 0.5), ("Zero Air", INF)]


def test_report_lines_print_like_the_jvm(spark, golden):
    _, flights, airline_lines = golden
    airlines = air.ingest_airlines(airline_lines)
    lines = ranking.report_lines(
        {
            "tuple": ranking.airline_ranking(flights, airlines),
            "bracket": ranking.airline_ranking_sql(spark, flights, airlines),
            "tsv": ranking.staged_ranking(flights, air.ingest_airlines_quoted(airline_lines)),
        }
    )
    got = {(r["style"], r["position"]): r["line"] for r in lines.collect()}
    assert got[("tuple", 1)] == "(Cedar Air,0.075)"
    assert got[("tuple", 4)] == "(Zero Air,Infinity)"
    assert got[("bracket", 1)] == "[Zero Air,null]"
    assert got[("tsv", 1)] == "Dune Air\t0.0"
    assert got[("tsv", 4)] == "\t0.5"


def test_airline_parsing_cases(spark):
    # Invented airline lines covering quotes, quoted commas, empty names and short lines.
    texts = ['"QQ","Quote Air"', 'MM,"Acme, Inc."', 'NN,""', "NN,", "", "JJ,Jet Air,1974", "IATA_CODE,AIRLINE"]
    lines = fx.airline_lines(spark, texts)
    plain = {r["line_id"]: (r["iata_code"], r["airline"]) for r in air.ingest_airlines(lines).collect()}
    assert plain == {1: ("QQ", "Quote Air"), 2: ("MM", "Acme"), 3: ("NN", ""), 6: ("JJ", "Jet Air"), 7: ("IATA_CODE", "AIRLINE")}
    quoted = {r["line_id"]: (r["iata_code"], r["airline"]) for r in air.ingest_airlines_quoted(lines).collect()}
    assert quoted == {1: ('"QQ"', '"Quote Air"'), 2: ("MM", '"Acme'), 3: ("NN", '""'), 6: ("JJ", "Jet Air")}
    rejected = {r["line_id"]: r["reason"] for r in air.rejected_airline_lines(lines).collect()}
    assert rejected == {4: "too_few_fields", 5: "too_few_fields"}


def test_negative_kpi_survives_stack_then_collapse(spark):
    lines = fx.flight_lines(spark, [fx.flight_line("NG", "-10", "5")])
    kpis = carrier_kpi(fl.ingest_flights(lines), "infinity")
    names = air.ingest_airlines_quoted(fx.airline_lines(spark, ["NG,Neg Air"]))
    collapsed = coalesce_by_key(stack_sources(kpis, names), "iata_code", {"airline": "", "kpi": 0.0})
    assert [tuple(r) for r in collapsed.collect()] == [("NG", "Neg Air", -0.5)]


def test_sums_do_not_wrap_at_32_bits(spark):
    lines = fx.flight_lines(spark, [fx.flight_line("BG", "2000000000", "5")] * 2)
    (row,) = carrier_totals(fl.ingest_flights(lines)).collect()
    assert row["total_distance"] == 4_000_000_000


def test_no_flights_gives_empty_inner_rankings_and_one_outer_row(spark):
    flights = fl.ingest_flights(fx.flight_lines(spark, ["YEAR,MONTH"]))
    airline_lines = fx.airline_lines(spark)
    airlines = air.ingest_airlines(airline_lines)
    assert ranking.airline_ranking(flights, airlines).count() == 0
    assert ranking.airline_ranking_sql(spark, flights, airlines).count() == 0
    outer = ranking.staged_ranking(flights, air.ingest_airlines_quoted(airline_lines)).collect()
    assert [tuple(r) for r in outer] == [("Alpha Air", 0.0)]


def test_stored_kpi_text(spark):
    # Stored lines made up for the test, with unreadable values and a tab in a name.
    rows = [(1, "kpi", "AA\t1.0E-4"), (1, "kpi", "BB\tInfinity"), (1, "kpi", "CC\tabc"), (1, "kpi", "DD\t inf"),
            (1, "kpi", "EE\t 0.25"), (1, "kpi", "FF"), (1, "kpi", "\t0.5"), (1, "joined", "Tab\tName\t0.1")]
    lines = fx.kpi_lines(spark, rows)
    ok = {r["key"]: r["kpi"] for r in kl.stored_kpi_values(lines).collect()}
    assert ok == {"AA": 0.0001, "BB": INF, "EE": 0.25, "": 0.5}
    bad = {r["line"]: r["reason"] for r in kl.rejected_stored_kpi_lines(lines).collect()}
    assert bad == {"CC\tabc": "bad_number", "DD\t inf": "bad_number", "FF": "too_few_fields", "Tab\tName\t0.1": "bad_number"}


def test_field_split_edge_cases(spark):
    lines = fx.flight_lines(spark, ["", ",,,", 'a,"",', "a,,b,,", "x"])
    got = {r["line_id"]: (list(r["fields"]), r["field_count"]) for r in fl.flight_line_fields(lines).collect()}
    assert got == {1: ([""], 1), 2: ([], 0), 3: (["a", '""'], 2), 4: (["a", "", "b"], 3), 5: (["x"], 1)}
    unq = {r["line_id"]: list(r["fields"]) for r in fl.flight_line_fields_unquoted(lines).collect()}
    assert unq[3] == ["a", ""]


def test_number_and_flag_rules(spark):
    texts = [fx.flight_line("AA", d, "1", c) for d, c in
             [("+7", "0.0"), ("-7", "N"), ("0012", " 0"), ("12.0", "false"), ("2147483647", ""), ("-2147483649", "0")]]
    lines = fx.flight_lines(spark, texts)
    nums = {r["line_id"]: r["distance"] for r in fl.flight_number_fields(lines).collect()}
    assert nums == {1: 7, 2: -7, 3: 12, 4: None, 5: 2147483647, 6: None}
    flags = {r["line_id"]: (r["flag_text"], r["cancelled"]) for r in fl.flight_cancel_flags(lines).collect()}
    # Line 5 ends in its empty flag, which the trailing-empty drop removes: 24 fields.
    assert flags == {1: ("0.0", True), 2: ("N", True), 3: (" 0", True), 4: ("false", True), 6: ("0", False)}
    with_tail = fx.flight_lines(spark, [fx.flight_line("AA", "1", "1", "") + ",x"])
    assert [tuple(r) for r in fl.flight_cancel_flags(with_tail).collect()] == [(1, "", False)]
    short = fx.flight_lines(spark, ["2015,1,1"])
    (row,) = fl.flight_number_fields(short).collect()
    assert (row["year"], row["distance"], row["arrival_delay"]) == (2015, None, None)


def test_utc_instant_ignores_session_time_zone(spark):
    from datetime import datetime, timezone

    from tarmac.functions.text import utc_instant

    df = spark.createDataFrame(
        [(datetime(2016, 3, 27, 1, 30, 0, 123456),), (datetime(1969, 12, 31, 23, 59, 59),)], "t TIMESTAMP_NTZ"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        micros = [r[0] for r in df.select(F.unix_micros(utc_instant("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = [int(datetime(2016, 3, 27, 1, 30, 0, 123456, tzinfo=timezone.utc).timestamp() * 1_000_000),
            -1_000_000]
    assert micros == want


def test_utc_wall_clock_round_trips_with_utc_instant(spark):
    from datetime import datetime

    from tarmac.functions.text import utc_instant, utc_wall_clock

    df = spark.createDataFrame([(datetime(2016, 7, 1, 12, 0, 0),)], "t TIMESTAMP_NTZ")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (row,) = df.select(utc_wall_clock(utc_instant("t")).alias("w")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["w"] == datetime(2016, 7, 1, 12, 0, 0)
