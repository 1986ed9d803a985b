"""Old landing files, repeated merges, CSV files, far-off years and interrupted stages."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from tarmac.operators.aggregates import carrier_totals
from tarmac.plans import diagnostics, entry, incremental, staged
from tarmac.sources import airlines as air
from tarmac.sources import flights as fl
from tarmac.sources.tables import FLIGHT_LINES_SCHEMA
from tarmac.streaming import flights as st

from . import fixtures as fx
from .conftest import as_multiset


def test_landing_files_with_old_dates_count(spark):
    lines = fx.flight_lines(spark)
    work = tempfile.mkdtemp(prefix="tarmac-old-")

    def load(ids: range, days_back: int) -> None:
        before = set(glob.glob(f"{work}/landing/*.parquet"))
        lines.where(F.col("line_id").isin(list(ids))).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        for path in set(glob.glob(f"{work}/landing/*.parquet")) - before:
            at = os.path.getmtime(path) - days_back * 86400
            os.utime(path, (at, at))
        stream = st.read_flight_stream(spark, f"{work}/landing")
        st.start_carrier_totals(stream, f"{work}/totals", f"{work}/checkpoint").awaitTermination()

    load(range(1, 12), 0)
    load(range(12, 24), 30)
    want = carrier_totals(fl.ingest_flights(lines)).collect()
    assert as_multiset(st.read_published(spark, f"{work}/totals", st.TOTALS_SCHEMA).collect()) == as_multiset(want)


def test_second_merge_changes_nothing(spark):
    lines = fx.flight_lines(spark)
    store = tempfile.mkdtemp(prefix="tarmac-store-") + "/s"
    first = as_multiset(incremental.upsert_by_arrival(spark, lines, store, "2015-06-01 00:00:00").collect())
    assert as_multiset(incremental.upsert_by_arrival(spark, lines, store, "2015-06-01 00:00:00").collect()) == first


def test_csv_files_rank_like_tables(spark):
    folder = tempfile.mkdtemp(prefix="tarmac-csv-")
    flights, airlines = fx.flight_lines(spark), fx.airline_lines(spark)
    flights.select("line").write.text(f"{folder}/flights.csv")
    airlines.select("line").write.text(f"{folder}/airlines.csv")
    for mode in (None, "1", "2"):
        want = entry.rank_by_mode(spark, flights, airlines, mode).collect()
        assert entry.rank_csv(spark, folder, mode).collect() == want


def test_far_off_years_do_not_end_the_late_report(spark):
    # Flight lines made up for the test: years far outside the calendar, and a late one.
    texts = [fx.flight_line("AA", "1", "1", year=y).replace(f"{y},,", f"{y},1,", 1) for y in ("200000000", "-200000000", "2014")]
    rows = [(i, "f.csv", datetime(2015, 3, 1), t) for i, t in enumerate(texts)]
    flights = fl.accepted_flights(fl.parse_flight_lines(spark.createDataFrame(rows, FLIGHT_LINES_SCHEMA)))
    got = {r.line_id: r.months_late for r in diagnostics.late_flight_lines(flights).collect()}
    assert got == {1: None, 2: 14}


def test_stop_after_a_stage_leaves_no_older_ranking(spark):
    flights = fl.ingest_flights(fx.flight_lines(spark))
    quoted = air.ingest_airlines_quoted(fx.airline_lines(spark))
    for stop in ("kpi", "joined"):
        out = tempfile.mkdtemp(prefix="tarmac-stop-")
        full = staged.publish_staged_ranking(spark, flights, quoted, out, "one").collect()
        staged.publish_staged_ranking(spark, flights, quoted, out, "two", until=stop)
        assert staged.read_final_ranking(spark, out).count() == 0
        assert staged.publish_staged_ranking(spark, flights, quoted, out, "two").collect() == full


def test_airlines_without_delays_by_hand(spark):
    flights = fl.ingest_flights(fx.flight_lines(spark))
    got = diagnostics.airlines_without_delays(flights, air.ingest_airlines(fx.airline_lines(spark)))
    assert as_multiset(got.collect()) == [("DD", ("Dune Air",)), ("EE", ("Echo Air",))]
