"""Versioned totals store: merge, upsert by arrival, resume without double counting."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tarmac.operators.aggregates import carrier_totals
from tarmac.plans import incremental
from tarmac.sources import flights as fl
from tarmac.sources.tables import FLIGHT_LINES_SCHEMA, LOAD_LOG_SCHEMA

from . import fixtures as fx


def delivered(spark):
    # Three invented deliveries of two flights each, made up for the test.
    rows = []
    files = [("f1.csv", datetime(2015, 1, 5)), ("f2.csv", datetime(2015, 6, 5)), ("f3.csv", datetime(2016, 2, 5))]
    codes = [("AA", "100", "10"), ("BB", "50", "5"), ("AA", "30", "3"), ("CC", "0", "4")]
    lid = 0
    for i, (name, at) in enumerate(files):
        for code, dist, delay in codes[i : i + 2]:
            lid += 1
            rows.append((lid, name, at, fx.flight_line(code, dist, delay)))
    return spark.createDataFrame(rows, FLIGHT_LINES_SCHEMA)


def totals_of(df):
    return sorted(tuple(r) for r in df.select("iata_code", "total_delay", "total_distance").collect())


def test_upsert_equals_totals_over_everything(spark):
    lines = delivered(spark)
    store = tempfile.mkdtemp(prefix="tarmac-store-") + "/s"
    got = incremental.upsert_by_arrival(spark, lines, store, "2015-06-01 00:00:00")
    assert totals_of(got) == totals_of(carrier_totals(fl.ingest_flights(lines)))
    assert incremental.latest_version(spark, store) == 2


def test_resume_loads_each_file_once_and_rerun_changes_nothing(spark):
    lines = delivered(spark)
    work = tempfile.mkdtemp(prefix="tarmac-resume-")
    journal, store = f"{work}/journal", f"{work}/store"
    # An invented load journal: a double commit, a start without commit, a ghost file.
    log = spark.createDataFrame(
        [(1, 1, "f1.csv", "started", None), (2, 1, "f1.csv", "committed", datetime(2015, 1, 6)),
         (3, 2, "f1.csv", "committed", datetime(2015, 1, 7)), (4, 3, "f2.csv", "started", datetime(2015, 6, 6)),
         (5, 3, "ghost.csv", "committed", datetime(2015, 6, 6))],
        LOAD_LOG_SCHEMA,
    )
    log.write.parquet(journal)
    done = log.where(F.col("status") == "committed").select("source_file").distinct()
    incremental.merge_into_store(spark, store, lines, done)
    pending = incremental.pending_files(lines, log)
    assert sorted((r["source_file"], r["line_count"], r["started_count"]) for r in pending.collect()) == [
        ("f2.csv", 2, 1), ("f3.csv", 2, 0)
    ]
    first = totals_of(incremental.resume_load(spark, lines, journal, store))
    assert first == totals_of(carrier_totals(fl.ingest_flights(lines)))
    version = incremental.latest_version(spark, store)
    again = totals_of(incremental.resume_load(spark, lines, journal, store))
    assert again == first and incremental.latest_version(spark, store) == version
    committed = spark.read.parquet(journal).where("status = 'committed'").select("source_file").distinct()
    assert sorted(r[0] for r in committed.collect()) == ["f1.csv", "f2.csv", "f3.csv", "ghost.csv"]


def test_store_commit_without_journal_entry_is_not_loaded_twice(spark):
    lines = delivered(spark)
    work = tempfile.mkdtemp(prefix="tarmac-resume-")
    journal, store = f"{work}/journal", f"{work}/store"
    spark.createDataFrame([], LOAD_LOG_SCHEMA).write.parquet(journal)
    f1 = spark.createDataFrame([("f1.csv",)], "source_file STRING")
    incremental.merge_into_store(spark, store, lines, f1)
    got = totals_of(incremental.resume_load(spark, lines, journal, store))
    assert got == totals_of(carrier_totals(fl.ingest_flights(lines)))


class Stop(Exception):
    """Stands for a lost driver."""


@pytest.mark.parametrize("step", ["before the tables", "before the commit", "within the commit", "after the commit"])
def test_a_merge_that_stopped_can_be_run_again(spark, monkeypatch, step):
    lines = delivered(spark)
    store = tempfile.mkdtemp(prefix="tarmac-store-") + "/s"
    incremental.merge_into_store(spark, store, lines.where("source_file = 'f1.csv'"))

    create_once = incremental.create_once

    def stop(*args):
        if step == "within the commit":
            with open(f"{store}/_commits/.half", "w") as half:
                half.write("00")
        if step == "after the commit":
            create_once(*args)
        raise Stop

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "merge_totals" if step == "before the tables" else "create_once", stop)
        with pytest.raises(Stop):
            incremental.merge_into_store(spark, store, lines)
    incremental.merge_into_store(spark, store, lines)
    assert totals_of(incremental.read_totals(spark, store)) == totals_of(carrier_totals(fl.ingest_flights(lines)))
    assert incremental.latest_version(spark, store) == 2


def test_of_two_merges_at_once_neither_is_lost(spark, monkeypatch):
    lines = delivered(spark)
    store = tempfile.mkdtemp(prefix="tarmac-store-") + "/s"
    create_once, rivals = incremental.create_once, ["f2.csv", "f1.csv"]

    def after_a_rival(spark, path, text):
        if rivals:
            incremental.merge_into_store(spark, store, lines.where(F.col("source_file") == rivals.pop()))
        return create_once(spark, path, text)

    monkeypatch.setattr(incremental, "create_once", after_a_rival)
    incremental.merge_into_store(spark, store, lines.where("source_file != 'f2.csv'"))
    assert totals_of(incremental.read_totals(spark, store)) == totals_of(carrier_totals(fl.ingest_flights(lines)))
    assert incremental.latest_version(spark, store) == 3
