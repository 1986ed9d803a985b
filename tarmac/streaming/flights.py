"""Streaming versions of the delay jobs: totals, monthly totals, ranking, quarantine.

Deliveries land as Parquet files of ``flight_lines``-shaped rows in a landing folder;
the file source picks them up in arrival order, a few files per micro-batch. Each job
keeps its progress in a checkpoint folder, so a stopped job restarts where it left off
and every line is counted once:

* Totals (per code, or per year, month and code) are a streaming aggregation; the
  running sums live in Spark's state store, are partially aggregated inside each task
  before the shuffle, and are saved with every checkpoint. There is no watermark: a
  flight delivered months late is still added to its own month. The state holds one
  row per group, so it grows with the number of carriers and months, not with
  flights.
* After each micro-batch the complete result replaces the published table. Replaying
  a batch after a failure writes the same table again, so nothing is counted twice.
  The table has two folders that are written in turn, so that :func:`read_published`
  finds a complete table at any moment, also during a write or after a stop in one.
* The ranking recomputes KPI, airline join and order from the complete totals after
  each batch, so the published ranking always matches the flights seen so far.
* Rejected lines are appended through the file sink, whose commit log makes each
  batch land exactly once, even when a batch is retried.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.aggregates import carrier_totals, kpi_from_totals
from tarmac.operators.joins import attach_names
from tarmac.operators.ordering import kpi_order, order_by_kpi
from tarmac.sources.flights import accepted_flights, parse_flight_lines
from tarmac.sources.tables import FLIGHT_LINES_SCHEMA

AVAILABLE_NOW = {"availableNow": True}

TOTALS_SCHEMA = "iata_code STRING, total_delay BIGINT, total_distance BIGINT"
MONTHLY_TOTALS_SCHEMA = f"year INT, month INT, {TOTALS_SCHEMA}"
RANKING_SCHEMA = "airline STRING, kpi DOUBLE"

# Spark skips landing files that are older than the newest one by more than this. Copied
# files keep old dates, so the limit lies beyond any of them.
MAX_FILE_AGE = "36500d"


def read_flight_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream ``flight_lines``-shaped Parquet files from a landing folder, oldest first,
    whatever their dates."""
    return (
        spark.readStream.schema(FLIGHT_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing_dir)
    )


def _published_version(spark: SparkSession, table: str) -> int:
    """The newest complete version of a published table, 0 before the first."""
    try:
        # A commit that is being replaced is an old one, so it may be missing.
        commits = spark.read.schema("id BIGINT").option("recursiveFileLookup", True).option("ignoreMissingFiles", True)
        return commits.parquet(f"{table}/commits").select(F.max("id")).first()[0] or 0
    except AnalysisException:
        return 0


def _version_folder(table: str, version: int) -> str:
    return f"{table}/version_{version % 2}"


def publish(result: DataFrame, table: str) -> None:
    """Replace the published table at ``table``, which has one writer at a time.

    The result goes to the folder that readers don't use, and a commit then points them
    to it.
    """
    spark = result.sparkSession
    version = _published_version(spark, table) + 1
    result.write.mode("overwrite").parquet(_version_folder(table, version))
    commit = spark.range(version, version + 1, 1, 1)
    commit.write.mode("overwrite").parquet(f"{table}/commits/{version % 2}")


def read_published(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest complete table at ``table``; an empty one before the first batch.

    Read it before two more batches are published, or call this again.
    """
    version = _published_version(spark, table)
    if not version:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_version_folder(table, version))


def _start(
    result: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None,
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> StreamingQuery:
    """Publish ``finish(result)`` after each micro-batch."""
    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _: publish(finish(batch), table))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def streaming_totals(stream: DataFrame, by: Sequence[str] = ("iata_code",)) -> DataFrame:
    """Running per-group totals of counted flights over a stream of lines."""
    flights = accepted_flights(parse_flight_lines(stream))
    if "month" in by:
        flights = flights.where(F.col("month").isNotNull())
    return carrier_totals(flights, by=by)


def start_carrier_totals(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``iata_code, total_delay, total_distance`` at ``table`` current."""
    return _start(streaming_totals(stream), table, checkpoint, trigger)


def start_monthly_carrier_totals(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``year, month, iata_code, total_delay, total_distance`` at ``table`` current.

    Flights whose month field is not a valid integer are left out.
    """
    totals = streaming_totals(stream, by=("year", "month", "iata_code"))
    return _start(totals, table, checkpoint, trigger)


def ranked_airlines(totals: DataFrame, airlines: DataFrame) -> DataFrame:
    """The rows of the main ranking computed from per-code totals: ``airline, kpi``."""
    return attach_names(kpi_from_totals(totals, "infinity"), airlines).select("airline", "kpi")


def start_airline_ranking(
    stream: DataFrame, airlines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the main ranking at ``table`` current; ``airlines`` is a static table."""

    def ranking(totals: DataFrame) -> DataFrame:
        # One file, sorted once. Joining sorted parts in one task would add up their memory.
        return ranked_airlines(totals, airlines).repartition(1).sortWithinPartitions(*kpi_order())

    return _start(streaming_totals(stream), table, checkpoint, trigger, ranking)


def start_rejected_lines(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every rejected line once to the quarantine table at ``table``."""
    rejected = (
        parse_flight_lines(stream)
        .where(F.col("reason").isNotNull())
        .select("line_id", "source_file", "line", "reason")
    )
    return (
        rejected.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_ranking(spark: SparkSession, table: str) -> DataFrame:
    """The published ranking in ranking order."""
    return order_by_kpi(read_published(spark, table, RANKING_SCHEMA))
