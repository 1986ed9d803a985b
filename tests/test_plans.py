"""The physical plans stay JVM-side, aggregate before shuffling and prune the scan."""

from __future__ import annotations

import contextlib
import io

from tarmac import jobs

from .conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_ranking_plan(spark):
    plan = plan_text(jobs.airline_ranking(spark, data_dir("sf0.01")))
    assert "partial_sum" in plan
    assert "EvalPython" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    flight_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "line:string" in line]
    assert flight_scan and all("arrived_at" not in s and "source_file" not in s for s in flight_scan)


def test_no_python_evaluation_in_any_batch_job(spark):
    d = data_dir("sf0.001")
    for name in ["carrier_kpi", "code_spelling_variants", "stored_join_stage", "ranking_report_lines",
                 "late_flight_lines", "duplicate_flight_lines", "airline_ranking_by_month"]:
        plan = plan_text(getattr(jobs, name)(spark, d))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan, name


def test_arrival_batches_push_their_filter_into_the_scan(spark):
    from pyspark.sql import functions as F

    from tarmac.operators.aggregates import carrier_totals
    from tarmac.sources import flights as fl
    from tarmac.sources import tables

    lines = tables.flight_lines(spark, data_dir("sf0.01"))
    bound = F.lit("2016-01-01 00:00:00").cast("timestamp_ntz")
    plan = plan_text(carrier_totals(fl.accepted_flights(fl.parse_flight_lines(lines.where(F.col("arrived_at") < bound)))))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("LessThan(arrived_at" in line for line in scan), scan
