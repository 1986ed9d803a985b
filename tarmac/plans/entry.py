"""Entry point that picks a ranking variant by a mode argument.

``mode`` ``"0"`` is the main ranking, ``"1"`` the SQL form and ``"2"`` the published
three-stage ranking; a missing mode or any other text (including ``" 1"`` or
``"01"``) falls back to the main ranking. ``flight_file`` limits the flights to one
delivered file; by default every line is read. The airline input is always the
whole airline file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import ranking, staged
from tarmac.sources.airlines import ingest_airlines, ingest_airlines_quoted
from tarmac.sources.flights import accepted_flights, parse_flight_lines
from tarmac.sources.tables import scan_lines
from tarmac.workspace import fresh_dir

MODES = ("0", "1", "2")
FLIGHTS_CSV, AIRLINES_CSV = "flights.csv", "airlines.csv"


def rank_by_mode(
    spark: SparkSession,
    flight_lines: DataFrame,
    airline_lines: DataFrame,
    mode: str | None = None,
    flight_file: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the ranking variant named by ``mode``; see the module docstring."""
    if flight_file is not None:
        flight_lines = flight_lines.where(F.col("source_file") == flight_file)
    flights = accepted_flights(parse_flight_lines(flight_lines))
    if mode == "1":
        return ranking.airline_ranking_sql(spark, flights, ingest_airlines(airline_lines))
    if mode == "2":
        target = out_dir or fresh_dir(spark, "staged_ranking")
        return staged.publish_staged_ranking(
            spark, flights, ingest_airlines_quoted(airline_lines), target, run_id=uuid.uuid4().hex
        )
    return ranking.airline_ranking(flights, ingest_airlines(airline_lines))


def rank_csv(
    spark: SparkSession,
    folder: str,
    mode: str | None = None,
    flights_file: str = FLIGHTS_CSV,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the ranking variant named by ``mode`` straight from CSV files.

    ``folder`` holds the flights file and ``airlines.csv``; each is a text file or a folder
    of them.
    """
    base = folder.rstrip("/")
    flights = scan_lines(spark, f"{base}/{flights_file}")
    return rank_by_mode(spark, flights, scan_lines(spark, f"{base}/{AIRLINES_CSV}"), mode, out_dir=out_dir)
