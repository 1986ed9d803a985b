"""Small hand-made input tables with every parsing and ranking edge case.

The lines are invented for the tests; the expected results were worked out by hand
from the parsing and ranking rules.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.tables import AIRLINE_LINES_SCHEMA, FLIGHT_LINES_SCHEMA, KPI_LINES_SCHEMA

AIRLINE_TEXT = [
    "IATA_CODE,AIRLINE",
    "AA,Alpha Air",
    "BB,Beta Air",
    "CC,Cedar Air",
    "DD,Dune Air",
    "EE,Echo Air",
    "ZZ,Zero Air",
]

# (line, outcome) pairs: None for accepted lines, else the reject reason.
FLIGHT_TEXT = [
    ("YEAR,,,,AIRLINE,,,,,,,,,,,,,DISTANCE,,,,,ARRIVAL_DELAY,,CANCELLED", "bad_number"),
    ("2015,,,,AA,,,,,,,,,,,,,100,,,,,30,,0", None),
    ("2015,,,,AA,,,,,,,,,,,,,300,,,,,10,,0,,,,,,", None),
    ("2015,,,,AA,,,,,,,,,,,,,500,,,,,-5,,0", None),
    ("2015,,,,AA,,,,,,,,,,,,,500,,,,,0,,0", None),
    ("2015,,,,AA,,,,,,,,,,,,,500,,,,,,,0", None),
    ("2015,,,,AA,,,,,,,,,,,,,500,,,,,99,,1", None),
    ("2015,,,,AA,,,,,,,,,,,,,500,,,,,99,,false", None),
    ('"2015",,,,"BB",,,,,,,,,,,,,"200",,,,,"20",,"0"', None),
    ("2015,,,,CC,,,,,,,,,,,,,500,,,,,25,,0", None),
    ("2015,,,,CC,,,,,,,,,,,,,500,,,,,25,,0", None),
    (",,,,CC,,,,,,,,,,,,,,,,,,+25,,,x", None),
    ('2015,,,,CC,"a,b",,,,,,,,,,,,100,,,,,10,,0', None),
    ("2015,,,,CC,,,,,,,,,,,,,100,,,,,10,,,,", "too_few_fields"),
    ("2015,,,,CC,,,,,,,,,,,,,100,,,,,5.0,,0", "bad_number"),
    ("2015,,,,CC,,,,,,,,,,,,,100,,,,, 5,,0", "bad_number"),
    ("2015,,,,CC,,,,,,,,,,,,,2147483648,,,,,5,,0", "bad_number"),
    ("n/a,,,,CC,,,,,,,,,,,,,100,,,,,5,,0", "bad_number"),
    ("2015,1,1", "too_few_fields"),
    ("2015,,,,DD,,,,,,,,,,,,,400,,,,,-3,,0", None),
    ("2015,,,,XX,,,,,,,,,,,,,100,,,,,50,,0", None),
    ("2015,,,,ZZ,,,,,,,,,,,,,10,,,,,3,,0", None),
    ("2015,,,,ZZ,,,,,,,,,,,,,-10,,,,,4,,0", None),
]

ARRIVED = datetime(2015, 3, 1, 12, 0, 0)


def flight_lines(spark: SparkSession, texts=None, source_file: str = "flights_2015_01_golden.csv") -> DataFrame:
    texts = [t for t, _ in FLIGHT_TEXT] if texts is None else texts
    rows = [(i + 1, source_file, ARRIVED, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, FLIGHT_LINES_SCHEMA)


def airline_lines(spark: SparkSession, texts=None) -> DataFrame:
    texts = AIRLINE_TEXT if texts is None else texts
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], AIRLINE_LINES_SCHEMA)


def kpi_lines(spark: SparkSession, rows) -> DataFrame:
    """``rows`` as ``(run_id, stage, line)``."""
    return spark.createDataFrame([(i + 1, r, s, t) for i, (r, s, t) in enumerate(rows)], KPI_LINES_SCHEMA)


def flight_line(code: str, distance: str, delay: str, cancelled: str = "0", year: str = "2015") -> str:
    """A 25-field line with the given code, distance, delay and flag."""
    fields = [""] * 25
    fields[0], fields[4], fields[17], fields[22], fields[24] = year, code, distance, delay, cancelled
    return ",".join(fields)
