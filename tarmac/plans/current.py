"""One current row per flight, kept from all deliveries of it.

A flight can be delivered more than once: repeated, corrected or completed by later files.
The flight table holds what its latest line says. Merging is associative, so batches can be
loaded in any order, and loading one more batch means merging it with the stored table
instead of reading all earlier lines again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import bind_columns
from tarmac.sources.flights import CANCEL_REASON, DAY, DELAY_CAUSES, FLIGHT_NUMBER, MONTH, YEAR, number_at, text_at

KEY = ["flight_date", "iata_code", "flight_number", "origin", "destination"]
VALUES = ["distance", "arrival_delay", "cancelled", "cancel_reason", *DELAY_CAUSES, "line_id"]
COLUMNS = [*KEY, *VALUES, "versions"]

TABLE_SCHEMA = (
    "flight_date DATE, iata_code STRING, flight_number STRING, origin STRING, destination STRING, distance INT, "
    "arrival_delay INT, cancelled BOOLEAN, cancel_reason STRING, "
    + ", ".join(f"{c} INT" for c in DELAY_CAUSES)
    + ", line_id BIGINT, versions BIGINT, arrived_at TIMESTAMP_NTZ"
)
UNDATED_SCHEMA = "line_id BIGINT, source_file STRING, line STRING"


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of three integers, NULL unless it exists and lies in years 1 to 9999."""
    first = F.when(year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    in_month = F.transform(F.array(first), lambda d: F.when(day.between(1, F.day(F.last_day(d))), F.date_add(d, day - 1)))
    return F.get(in_month, 0)


def with_flight_date(flights: DataFrame) -> DataFrame:
    """Accepted flights with their ``flight_date``, NULL where the line has none."""
    # Each step is bound once; nested in each other the reads would be repeated many times.
    read = bind_columns(flights, _year=number_at(YEAR), _month=number_at(MONTH), _day=number_at(DAY))
    return bind_columns(read, flight_date=calendar_date(*map(F.col, ("_year", "_month", "_day")))).drop("_year", "_month", "_day")


def flight_versions(flights: DataFrame) -> DataFrame:
    """Accepted flights with their date and all that the flight table keeps, one version each.

    ``flight_date`` is NULL where year, month and day don't form a date. A missing or empty
    cancellation reason or cause is NULL, and so is a cause that isn't an integer.
    """
    return with_flight_date(flights).select(
        "flight_date",
        "iata_code",
        text_at(FLIGHT_NUMBER).alias("flight_number"),
        "origin",
        F.col("dest").alias("destination"),
        "distance",
        "arrival_delay",
        "cancelled",
        F.nullif(text_at(CANCEL_REASON), F.lit("")).alias("cancel_reason"),
        *[number_at(i).alias(cause) for cause, i in DELAY_CAUSES.items()],
        "line_id",
        F.lit(1).cast("bigint").alias("versions"),
        "arrived_at",
        "source_file",
        "line",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per flight: its latest line, by ``arrived_at`` and then ``line_id``.

    ``versions`` counts all lines of the flight. Rows of earlier results can be among the
    input, so a stored table and new lines merge in one go.
    """
    latest = F.max(F.struct("arrived_at", F.col("line_id").alias("_line_id"), F.struct(*VALUES).alias("_values")))
    merged = versions.groupBy(*KEY).agg(latest.alias("_latest"), F.sum("versions").alias("versions"))
    return merged.select(*KEY, "_latest._values.*", "versions", "_latest.arrived_at")


def write_current_flights(flights: DataFrame, out_dir: str, stored: DataFrame | None = None) -> None:
    """Write the flight table to ``out_dir/flights``, and lines without a date to ``out_dir/undated``.

    ``flights`` are accepted flights. With ``stored``, the flight table written by earlier
    calls, they are merged into it, in whatever order the batches were delivered. Every batch
    of lines must be merged once. ``out_dir`` must be new.
    """
    versions = flight_versions(flights)
    undated = versions.where(F.col("flight_date").isNull()).select("line_id", "source_file", "line")
    undated.write.mode("error").parquet(f"{out_dir}/undated")
    dated = versions.where(F.col("flight_date").isNotNull()).drop("source_file", "line")
    latest_versions(dated if stored is None else dated.unionByName(stored)).write.mode("error").parquet(f"{out_dir}/flights")


def read_current_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    """The flight table, with the ``arrived_at`` of each kept line as its last column."""
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{out_dir}/flights")


def read_undated_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted lines whose year, month and day form no date: ``line_id, source_file, line``."""
    return spark.read.schema(UNDATED_SCHEMA).parquet(f"{out_dir}/undated")
