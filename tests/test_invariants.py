"""Properties that must hold on the real tables, whatever their contents."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.operators.aggregates import carrier_totals, coalesce_by_key, merge_totals
from tarmac.operators.joins import stack_sources
from tarmac.plans import ranking
from tarmac.sources import airlines as air
from tarmac.sources import flights as fl
from tarmac.sources import tables

from .conftest import as_multiset, data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_line_lands_in_exactly_one_output(spark, folder):
    lines = tables.flight_lines(spark, data_dir(folder))
    parsed = fl.parse_flight_lines(lines)
    accepted = parsed.where("reason IS NULL").count()
    rejected = parsed.where("reason IS NOT NULL").count()
    assert accepted + rejected == lines.count()
    assert fl.ingest_flights(lines).count() == accepted
    airline_lines = tables.airline_lines(spark, data_dir(folder))
    assert air.ingest_airlines(airline_lines).count() + air.rejected_airline_lines(airline_lines).count() == airline_lines.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_per_file_totals_merge_into_the_whole(spark, folder):
    flights = jobs.flights(spark, data_dir(folder))
    per_file = carrier_totals(flights, by=("source_file", "iata_code"))
    merged = merge_totals(per_file)
    assert as_multiset(merged.collect()) == as_multiset(carrier_totals(flights).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_stack_then_collapse_equals_outer_join(spark, folder):
    d = data_dir(folder)
    stacked = stack_sources(jobs.carrier_kpi(spark, d), jobs.airlines_quoted(spark, d))
    collapsed = coalesce_by_key(stacked, "iata_code", {"airline": "", "kpi": 0.0})
    assert as_multiset(collapsed.collect()) == as_multiset(jobs.attach_airline_names_outer(spark, d).collect())


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.001")
    lines = tables.flight_lines(spark, d)
    airlines = jobs.airlines(spark, d)
    one = ranking.airline_ranking(fl.accepted_flights(fl.parse_flight_lines(lines.repartition(1))), airlines)
    many = ranking.airline_ranking(fl.accepted_flights(fl.parse_flight_lines(lines.repartition(17))), airlines)
    assert [tuple(r) for r in one.collect()] == [tuple(r) for r in many.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranking_order_and_sql_form_agree(spark, folder):
    d = data_dir(folder)
    main = [tuple(r) for r in jobs.airline_ranking(spark, d).collect()]
    keys = [(math.inf if k is None else k, a) for a, k in main]
    assert keys == sorted(keys)
    sql = [tuple(r) for r in jobs.airline_ranking_sql(spark, d).collect()]
    assert [r for r in sql if r[1] is not None] == [r for r in main if not math.isinf(r[1])]
    assert all(r[1] is None for r in sql[: len(sql) - len([r for r in sql if r[1] is not None])])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_meet_their_bounds(spark, folder):
    d = data_dir(folder)
    flights = jobs.flights(spark, d)
    exact = flights.select(F.count_distinct("iata_code")).first()[0]
    (est,) = jobs.approx_distinct_flight_codes(spark, d).first()
    assert abs(est - exact) <= 0.05 * exact
    delays = {}
    for r in flights.where("NOT cancelled AND arrival_delay > 0").select("iata_code", "arrival_delay").collect():
        delays.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_arrival_delay_median(spark, d).collect():
        values = delays[r["iata_code"]]
        n = len(values)
        assert r["counted_flights"] == n and r["median_delay"] in values
        assert sum(v < r["median_delay"] for v in values) <= 0.51 * n
        assert sum(v > r["median_delay"] for v in values) <= 0.51 * n
    exact_kpi = {r[0]: r[1] for r in jobs.carrier_kpi(spark, d).collect()}
    approx_kpi = {r[0]: r[1] for r in jobs.approx_carrier_kpi(spark, d).collect()}
    assert approx_kpi.keys() == exact_kpi.keys()
    for code, k in exact_kpi.items():
        assert (approx_kpi[code] == k) if math.isinf(k) else abs(approx_kpi[code] - k) <= 0.01 * abs(k)


def test_sampled_ranking_is_a_ranking_of_known_airlines(spark):
    d = data_dir("sf0.01")
    sample = [tuple(r) for r in jobs.sampled_airline_ranking(spark, d).collect()]
    names = {r["airline"] for r in jobs.airlines(spark, d).collect()}
    assert sample and all(a in names and n > 0 for a, _, n in sample)
    keys = [(k, a) for a, k, _ in sample]
    assert keys == sorted(keys)
    full = {r["iata_code"]: r["delayed_flights"] for r in jobs.carrier_flight_counts(spark, d).collect()}
    assert sum(n for _, _, n in sample) < sum(full.values())


def test_jobs_on_the_written_typed_table_match_jobs_on_raw_lines(spark):
    import tempfile

    from tarmac.operators.aggregates import carrier_kpi
    from tarmac.plans import ingest

    d = data_dir("odd")
    out = tempfile.mkdtemp(prefix="tarmac-typed-") + "/flights"
    ingest.write_flight_tables(tables.flight_lines(spark, d), out)
    typed = ingest.read_typed_flights(spark, out, all_columns=True)
    raw = jobs.flights(spark, d)
    assert as_multiset(carrier_kpi(typed).collect()) == as_multiset(carrier_kpi(raw).collect())
    names = jobs.airlines(spark, d)
    assert [tuple(r) for r in ranking.airline_ranking(typed, names).collect()] == [
        tuple(r) for r in ranking.airline_ranking(raw, names).collect()
    ]
    assert as_multiset(ingest.read_quarantine(spark, out).collect()) == as_multiset(
        fl.rejected_flight_lines(tables.flight_lines(spark, d)).collect()
    )


def test_every_job_runs_on_empty_tables(spark):
    import inspect
    import tempfile

    from tarmac.sources.tables import AIRLINE_LINES_SCHEMA, FLIGHT_LINES_SCHEMA, KPI_LINES_SCHEMA, LOAD_LOG_SCHEMA

    folder = tempfile.mkdtemp(prefix="tarmac-empty-")
    for name, schema in [("flight_lines", FLIGHT_LINES_SCHEMA), ("airline_lines", AIRLINE_LINES_SCHEMA),
                         ("kpi_lines", KPI_LINES_SCHEMA), ("load_log", LOAD_LOG_SCHEMA)]:
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ != "tarmac.jobs" or name.startswith("_"):
            continue
        rows = [tuple(r) for r in job(spark, folder).collect()]
        one_row = {"overall_delay_kpi": [(0, None, None, None)], "approx_distinct_flight_codes": [(0.0,)]}
        assert rows == one_row.get(name, []), name
