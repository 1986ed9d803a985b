"""Text outputs on real tables against lines built in Python from the typed results."""

from __future__ import annotations

import os
import tempfile

import pytest

from tarmac import jobs
from tarmac.plans import entry
from tarmac.sources import flights as fl
from tarmac.sources import tables

from . import fixtures as fx
from .conftest import data_dir
from .test_text import jvm_text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kpi_table_export_lines(spark, folder):
    d = data_dir(folder)
    kpis = sorted((r["iata_code"], r["kpi"]) for r in jobs.carrier_kpi(spark, d).collect())
    kpis.sort(key=lambda kv: kv[0].encode("utf-8"))
    want = [(i + 1, f"{code}\t{jvm_text(kpi)}") for i, (code, kpi) in enumerate(kpis)]
    got = [(r["line_no"], r["line"]) for r in jobs.kpi_table_export(spark, d).collect()]
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_lines(spark, folder):
    d = data_dir(folder)
    styles = {
        "tuple": ("(", ",", ")", jobs.airline_ranking),
        "bracket": ("[", ",", "]", jobs.airline_ranking_sql),
        "tsv": ("", "\t", "", jobs.staged_ranking),
    }
    want = set()
    for style, (left, sep, right, job) in styles.items():
        for pos, r in enumerate(job(spark, d).collect(), start=1):
            text = "null" if r["kpi"] is None else jvm_text(r["kpi"])
            want.add((style, pos, f"{left}{r['airline']}{sep}{text}{right}"))
    got = {(r["style"], r["position"], r["line"]) for r in jobs.ranking_report_lines(spark, d).collect()}
    assert got == want


def test_raw_csv_files_parse_like_the_table(spark):
    folder = tempfile.mkdtemp(prefix="tarmac-raw-")
    with open(os.path.join(folder, "flights_2015_01_a.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(t for t, _ in fx.FLIGHT_TEXT) + "\n")
    lines = tables.scan_lines(spark, folder)
    assert {r["source_file"] for r in lines.collect()} == {"flights_2015_01_a.csv"}
    parsed = fl.parse_flight_lines(lines)
    assert parsed.where("reason IS NULL").count() == 16
    assert parsed.where("reason IS NOT NULL").count() == 7


@pytest.mark.parametrize("mode", [None, "0", "1", "2", " 1", "01", "x"])
def test_mode_dispatch(spark, mode):
    d = data_dir("sf0.001")
    lines, airline_lines = tables.flight_lines(spark, d), tables.airline_lines(spark, d)
    got = [tuple(r) for r in entry.rank_by_mode(spark, lines, airline_lines, mode).collect()]
    expected_job = {"1": jobs.airline_ranking_sql, "2": jobs.airline_ranking_outer}.get(mode, jobs.airline_ranking)
    assert got == [tuple(r) for r in expected_job(spark, d).collect()]


def test_mode_dispatch_for_one_file(spark):
    d = data_dir("sf0.001")
    lines, airline_lines = tables.flight_lines(spark, d), tables.airline_lines(spark, d)
    first = lines.select("source_file").orderBy("source_file").first()[0]
    got = [tuple(r) for r in entry.rank_by_mode(spark, lines, airline_lines, None, flight_file=first).collect()]
    by_file = [(r["airline"], r["kpi"]) for r in jobs.airline_ranking_by_file(spark, d).collect() if r["source_file"] == first]
    assert got == by_file


def test_command_line_prints_the_ranking_in_order(spark, capsys):
    from tarmac.__main__ import main

    d = data_dir("sf0.001")
    assert main([d]) == 0
    printed = capsys.readouterr().out.splitlines()
    ranking = jobs.airline_ranking(spark, d).collect()
    assert printed == [f"({r['airline']},{jvm_text(r['kpi'])})" for r in ranking]
