"""Ingest raw flight lines into a typed flight table and a quarantine table.

One scan and one write produce both outputs: the parsed lines are written once,
partitioned by ``outcome`` (``accepted`` or ``rejected``). Accepted rows carry the
typed values; rejected rows carry the raw line and the reason. A malformed line never
fails the job; it lands in the quarantine partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.flights import DELAY_CAUSES, FLIGHT_COLUMNS, parse_flight_lines

ACCEPTED = "accepted"
REJECTED = "rejected"

# The written table, partition column last; reading with it needs no schema inference,
# so an input without lines reads back as an empty table.
TABLE_SCHEMA = (
    "line_id BIGINT, source_file STRING, arrived_at TIMESTAMP_NTZ, year INT, month INT, iata_code STRING, "
    "origin STRING, dest STRING, distance INT, arrival_delay INT, cancelled BOOLEAN, cancel_reason STRING, "
    + "".join(f"{cause} INT, " for cause in DELAY_CAUSES)
    + "line STRING, reason STRING, outcome STRING"
)


def write_flight_tables(lines: DataFrame, out_dir: str, rejected_only: bool = False) -> None:
    """Parse ``flight_lines``-shaped rows and write them under ``out_dir`` by outcome.

    ``rejected_only`` writes the quarantine alone.
    """
    parsed = parse_flight_lines(lines)
    if rejected_only:
        parsed = parsed.where(F.col("reason").isNotNull())
    rejected = F.col("reason").isNotNull()
    (
        parsed.select(
            "line_id",
            "source_file",
            "arrived_at",
            "year",
            "month",
            "iata_code",
            "origin",
            "dest",
            "distance",
            "arrival_delay",
            "cancelled",
            "cancel_reason",
            *DELAY_CAUSES,
            F.when(rejected, F.col("line")).alias("line"),
            "reason",
            F.when(rejected, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)).alias("outcome"),
        )
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(out_dir)
    )


def read_typed_flights(spark: SparkSession, out_dir: str, all_columns: bool = False) -> DataFrame:
    """The typed flight table written by :func:`write_flight_tables`.

    By default ``line_id, year, iata_code, distance, arrival_delay, cancelled``;
    ``all_columns`` also keeps ``source_file, arrived_at, month, origin, dest``, the
    cancellation reason and the delay causes, which is all that rankings and reports of
    them need.
    """
    table = spark.read.schema(TABLE_SCHEMA).parquet(out_dir).where(F.col("outcome") == ACCEPTED)
    if all_columns:
        return table.drop("line", "reason", "outcome")
    return table.select(*FLIGHT_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines: ``line_id, source_file, line, reason``."""
    table = spark.read.schema(TABLE_SCHEMA).parquet(out_dir).where(F.col("outcome") == REJECTED)
    return table.select("line_id", "source_file", "line", "reason")
