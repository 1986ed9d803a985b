"""The staged ranking keeps complete stages of its run and rewrites stale ones."""

from __future__ import annotations

import glob
import os
import tempfile

from tarmac.plans import ranking, staged
from tarmac.sources import airlines as air
from tarmac.sources import flights as fl

from . import fixtures as fx


def folder_lines(path: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    return lines


def test_published_stages_and_result(spark):
    flights = fl.ingest_flights(fx.flight_lines(spark))
    quoted = air.ingest_airlines_quoted(fx.airline_lines(spark))
    out = tempfile.mkdtemp(prefix="tarmac-staged-")
    final = [tuple(r) for r in staged.publish_staged_ranking(spark, flights, quoted, out, "run-1").collect()]
    assert final == [tuple(r) for r in ranking.staged_ranking(flights, quoted).collect()]
    assert folder_lines(f"{out}/kpi") == ["AA\t0.1", "BB\t0.1", "CC\t0.075", "XX\t0.5", "ZZ\tInfinity"]
    assert folder_lines(f"{out}/joined") == [
        "Alpha Air\t0.1", "Beta Air\t0.1", "Cedar Air\t0.075", "Dune Air\t0.0", "Echo Air\t0.0", "\t0.5", "Zero Air\tInfinity"
    ]
    assert folder_lines(f"{out}/final") == ["Dune Air\t0.0", "Cedar Air\t0.075", "Alpha Air\t0.1", "\t0.5", "Zero Air\tInfinity"]


def test_tab_in_name_is_lost_before_the_final_stage(spark):
    flights = fl.ingest_flights(fx.flight_lines(spark, [fx.flight_line("TB", "10", "1"), fx.flight_line("OK", "10", "2")]))
    # Invented airline file with a name holding a tab.
    quoted = air.ingest_airlines_quoted(fx.airline_lines(spark, ["TB,Tab\tAir", "OK,Okay Air"]))
    out = tempfile.mkdtemp(prefix="tarmac-staged-")
    final = [tuple(r) for r in staged.publish_staged_ranking(spark, flights, quoted, out, "r").collect()]
    assert final == [("Okay Air", 0.2)]
    assert final == [tuple(r) for r in ranking.staged_ranking(flights, quoted).collect()]


def test_rerun_after_stop_replaces_partial_and_stale_stages(spark):
    flights = fl.ingest_flights(fx.flight_lines(spark))
    quoted = air.ingest_airlines_quoted(fx.airline_lines(spark))
    clean = tempfile.mkdtemp(prefix="tarmac-clean-")
    staged.publish_staged_ranking(spark, flights, quoted, clean, "clean")

    out = tempfile.mkdtemp(prefix="tarmac-stopped-")
    older = fl.ingest_flights(fx.flight_lines(spark, [fx.flight_line("AA", "10", "9")]))
    staged.publish_staged_ranking(spark, older, quoted, out, "older")
    staged.publish_staged_ranking(spark, flights, quoted, out, "now", until="kpi")
    kpi_files = sorted(glob.glob(f"{out}/kpi/part-*"))
    with open(os.path.join(out, "joined", "part-99999-partial.txt"), "w", encoding="utf-8") as fh:
        fh.write("Partial Air\t0.5\n")
    assert staged.stage_status(spark, out, "now") == {"kpi": "complete", "joined": "stale", "final": "stale"}

    staged.publish_staged_ranking(spark, flights, quoted, out, "now")
    assert sorted(glob.glob(f"{out}/kpi/part-*")) == kpi_files
    for stage in staged.STAGES:
        assert folder_lines(f"{out}/{stage}") == folder_lines(f"{clean}/{stage}")
        assert len(glob.glob(f"{out}/{stage}/part-*")) == 1
    assert staged.stage_status(spark, out, "now") == {s: "complete" for s in staged.STAGES}


def test_publishing_with_no_flights(spark):
    flights = fl.ingest_flights(fx.flight_lines(spark, ["YEAR,MONTH"]))
    quoted = air.ingest_airlines_quoted(fx.airline_lines(spark))
    out = tempfile.mkdtemp(prefix="tarmac-staged-")
    final = [tuple(r) for r in staged.publish_staged_ranking(spark, flights, quoted, out, "empty").collect()]
    assert final == [("Alpha Air", 0.0)]
    assert folder_lines(f"{out}/kpi") == []
    assert staged.stage_status(spark, out, "empty") == {s: "complete" for s in staged.STAGES}
