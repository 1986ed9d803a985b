"""Streaming jobs over a landing folder equal the batch jobs, across restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.operators.aggregates import carrier_totals
from tarmac.plans import ranking
from tarmac.sources import airlines as air
from tarmac.sources import flights as fl
from tarmac.streaming import flights as st

from .conftest import as_multiset
from . import fixtures as fx


def land(lines, landing: str, ids: range) -> None:
    lines.where(lines.line_id.isin(list(ids))).coalesce(1).write.mode("append").parquet(landing)


def test_totals_and_quarantine_across_a_restart(spark):
    lines = fx.flight_lines(spark)
    work = tempfile.mkdtemp(prefix="tarmac-stream-")
    landing = f"{work}/landing"
    land(lines, landing, range(1, 12))

    def run_both() -> None:
        st.start_carrier_totals(st.read_flight_stream(spark, landing), f"{work}/totals", f"{work}/cp_t").awaitTermination()
        st.start_rejected_lines(st.read_flight_stream(spark, landing), f"{work}/quarantine", f"{work}/cp_q").awaitTermination()

    run_both()
    land(lines, landing, range(12, 24))
    run_both()
    run_both()
    want = carrier_totals(fl.ingest_flights(lines)).collect()
    assert as_multiset(st.read_published(spark, f"{work}/totals", st.TOTALS_SCHEMA).collect()) == as_multiset(want)
    quarantined = spark.read.parquet(f"{work}/quarantine").collect()
    assert as_multiset(quarantined) == as_multiset(fl.rejected_flight_lines(lines).collect())


def test_ranking_and_monthly_totals(spark):
    # Flight lines made up for the test, one with an invalid month.
    texts = [fx.flight_line(c, d, t) for c, d, t in [("AA", "100", "5"), ("BB", "10", "1"), ("AA", "0", "2"), ("ZZ", "0", "3")]]
    texts.append("2015,x," + ",".join([""] * 2) + ",AA," + ",".join([""] * 12) + ",10,,,,,4,,0")
    lines = fx.flight_lines(spark, texts)
    airline_lines = fx.airline_lines(spark)
    work = tempfile.mkdtemp(prefix="tarmac-stream-")
    land(lines, f"{work}/landing", range(1, 10))
    airlines = air.ingest_airlines(airline_lines)
    st.start_airline_ranking(
        st.read_flight_stream(spark, f"{work}/landing"), airlines, f"{work}/ranking", f"{work}/cp_r"
    ).awaitTermination()
    got = [tuple(r) for r in st.read_ranking(spark, f"{work}/ranking").collect()]
    flights = fl.accepted_flights(fl.parse_flight_lines(lines))
    assert got == [tuple(r) for r in ranking.airline_ranking(flights, airlines).collect()]
    st.start_monthly_carrier_totals(
        st.read_flight_stream(spark, f"{work}/landing"), f"{work}/monthly", f"{work}/cp_m"
    ).awaitTermination()
    monthly = as_multiset(st.read_published(spark, f"{work}/monthly", st.MONTHLY_TOTALS_SCHEMA).collect())
    # The line with month "x" is accepted but has no valid month, so it is left out.
    assert monthly == as_multiset([(2015, 0, "AA", 7, 100), (2015, 0, "BB", 1, 10), (2015, 0, "ZZ", 3, 0)])


def test_readers_find_a_complete_table_when_a_write_stops(spark):
    table = tempfile.mkdtemp(prefix="tarmac-published-")
    made = lambda n: spark.createDataFrame([("Alpha", float(n))], st.RANKING_SCHEMA)
    read = lambda: [tuple(r) for r in st.read_ranking(spark, table).collect()]
    assert read() == []
    for n in (1, 2, 3):
        st.publish(made(n), table)
        assert read() == [("Alpha", n)]
        stopped = made(n).select("airline", F.raise_error(F.lit("stopped")).cast("double").alias("kpi"))
        with pytest.raises(Exception, match="stopped"):
            st.publish(stopped, table)
        assert read() == [("Alpha", n)]


def test_the_published_ranking_is_sorted_once(spark, monkeypatch):
    plans, publish = [], st.publish

    def noted(result, table):
        plans.append(result._jdf.queryExecution().executedPlan().toString())
        publish(result, table)

    monkeypatch.setattr(st, "publish", noted)
    work = tempfile.mkdtemp(prefix="tarmac-stream-")
    land(fx.flight_lines(spark), f"{work}/landing", range(1, 24))
    stream = st.read_flight_stream(spark, f"{work}/landing")
    st.start_airline_ranking(stream, air.ingest_airlines(fx.airline_lines(spark)), f"{work}/ranking", f"{work}/cp").awaitTermination()
    assert plans and not any("rangepartitioning" in plan for plan in plans)
