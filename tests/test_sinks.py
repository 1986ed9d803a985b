"""Text tables: single file, order in the file, overwrite, exact read back."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tarmac.operators.aggregates import carrier_kpi
from tarmac.sources import flights as fl
from tarmac.sources.kpi_lines import read_kpi_table
from tarmac.sources.sinks import read_numbered_lines, write_kpi_table

from . import fixtures as fx


def test_kpi_table_round_trip_and_order(spark):
    # Invented codes, including an empty one and one with a trailing space.
    lines = fx.flight_lines(spark, [fx.flight_line(c, d, "7") for c, d in
                                    [("ZZ", "0"), ("AA", "3"), ("", "9"), ("Mm ", "70000"), ("NE", "-3")]])
    kpis = carrier_kpi(fl.ingest_flights(lines), "infinity")
    out = tempfile.mkdtemp(prefix="tarmac-sink-") + "/kpi"
    write_kpi_table(kpis, out, key="iata_code")
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    got = [r["line"] for r in read_numbered_lines(spark, out).collect()]
    assert got == ["\t0.7777777777777778", "AA\t2.3333333333333335", "Mm \t1.0E-4", "NE\t-2.3333333333333335", "ZZ\tInfinity"]
    back = {r["key"]: r["kpi"] for r in read_kpi_table(spark, out).collect()}
    assert back == {r["iata_code"]: r["kpi"] for r in kpis.collect()}


def test_rewrite_replaces_earlier_output(spark):
    out = tempfile.mkdtemp(prefix="tarmac-sink-") + "/kpi"
    big = spark.createDataFrame([(f"C{i:02d}", float(i)) for i in range(20)], "iata_code STRING, kpi DOUBLE")
    write_kpi_table(big, out, key="iata_code")
    write_kpi_table(big.where(F.col("kpi") < 2), out, key="iata_code")
    assert [r["line"] for r in read_numbered_lines(spark, out).collect()] == ["C00\t0.0", "C01\t1.0"]
