"""Incremental loading of flight files into a stored per-code totals table.

The store is a folder of immutable tables plus a commit log::

    <store>/batches/attempt=<id>/   totals per file and code of the files that one merge adds
    <store>/totals/attempt=<id>/    per-code totals after that merge
    <store>/files/attempt=<id>/     the source files that it added
    <store>/_commits/<version>      a small file that names the merge which made this version

A merge reads the latest version, adds the totals of new files (codes present in both get
both sums added, new codes are inserted, the others keep their row), writes the result under
an id of its own and then creates the file of the next version. That file appears whole or
not at all, and only once. A merge that stops before leaves tables that no version names:
readers never see them and nothing stands in the way of the next merge. If another merge was
faster, the batch is merged again on top of that one, without reading its lines again.
Because the store knows its files, none is ever loaded twice, even if the load journal missed
a commit entry.

The load journal (``load_log``-shaped: ``entry_id, run_id, source_file, status,
logged_at``) records ``started``/``failed``/``committed`` per file. A resumed load
treats a file as loaded when the journal or the store says so, loads the rest, and
appends a ``committed`` entry for every file the store holds without one; a further
rerun finds nothing to do.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import utc_wall_clock
from tarmac.operators.aggregates import carrier_totals, merge_totals
from tarmac.sources.flights import accepted_flights, parse_flight_lines
from tarmac.sources.sinks import create_once
from tarmac.sources.tables import LOAD_LOG_SCHEMA

TOTALS_SCHEMA = "iata_code STRING, total_delay BIGINT, total_distance BIGINT"
FILES_SCHEMA = "source_file STRING"
COMMITTED = "committed"
STARTED = "started"


def _commits(spark: SparkSession, store: str) -> DataFrame:
    """``version, attempt`` of every version of the store."""
    try:
        names = spark.read.text(f"{store.rstrip('/')}/_commits")
    except AnalysisException:
        return spark.createDataFrame([], "version BIGINT, attempt STRING")
    return names.select(F.col("_metadata.file_name").cast("bigint").alias("version"), F.col("value").alias("attempt"))


def _latest(spark: SparkSession, store: str) -> tuple[int, str | None]:
    latest = _commits(spark, store).agg(F.max(F.struct("version", "attempt"))).first()[0]
    return (latest["version"], latest["attempt"]) if latest else (0, None)


def latest_version(spark: SparkSession, store: str) -> int:
    """The highest version of the store, 0 when nothing is committed."""
    return _latest(spark, store)[0]


def _totals_after(spark: SparkSession, store: str, attempt: str | None) -> DataFrame:
    if attempt is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{store.rstrip('/')}/totals/attempt={attempt}")


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """The stored totals of the latest version (empty before the first)."""
    return _totals_after(spark, store, _latest(spark, store)[1])


def loaded_files(spark: SparkSession, store: str) -> DataFrame:
    """Source files that the store's versions have loaded: ``source_file``."""
    if not latest_version(spark, store):
        return spark.createDataFrame([], FILES_SCHEMA)
    files = spark.read.schema(f"{FILES_SCHEMA}, attempt STRING").parquet(f"{store.rstrip('/')}/files")
    return files.join(_commits(spark, store), "attempt", "left_semi").select("source_file")


def merge_into_store(spark: SparkSession, store: str, lines: DataFrame, files: DataFrame | None = None) -> int:
    """Merge the totals of delivered files into the store; returns its version then.

    Of the files in ``lines`` those are merged that ``files`` lists (by default all) and that
    the store doesn't hold yet. Lines are reduced to totals per file and code before file
    lists come in, so no line passes a shuffle, however long the lists are. Without anything
    new the store stays as it is.
    """
    store = store.rstrip("/")
    batch = f"{store}/batches/attempt={uuid.uuid4().hex}"
    flights = accepted_flights(parse_flight_lines(lines))
    totals = carrier_totals(flights, by=("source_file", "iata_code"))
    # Files without a counted flight are loaded too.
    every_file = lines.select("source_file").distinct()
    totals = every_file.join(totals, "source_file", "left")
    if files is not None:
        totals = totals.join(files.select("source_file"), "source_file", "left_semi")
    totals.write.parquet(batch)
    while True:
        version, current = _latest(spark, store)
        new = spark.read.schema(f"{FILES_SCHEMA}, {TOTALS_SCHEMA}").parquet(batch)
        new = new.join(loaded_files(spark, store), "source_file", "left_anti")
        if new.isEmpty():
            return version
        attempt = uuid.uuid4().hex
        counted = new.where("total_delay IS NOT NULL")
        merged = merge_totals(_totals_after(spark, store, current), counted)
        merged.write.parquet(f"{store}/totals/attempt={attempt}")
        new.select("source_file").distinct().write.parquet(f"{store}/files/attempt={attempt}")
        if create_once(spark, f"{store}/_commits/{version + 1:08d}", attempt):
            return version + 1


def upsert_by_arrival(spark: SparkSession, lines: DataFrame, store: str, cutoff: str) -> DataFrame:
    """Store the totals of files delivered before ``cutoff``, then merge those of files
    delivered at or after it; returns the stored table after the merge.

    Files that the store holds already are left out, so a second call, or one after a
    stop between the two merges, counts every file once. Every line of a file carries the
    file's delivery time, so each batch is a row filter on ``arrived_at`` that reaches the
    Parquet scan.
    """
    at = F.col("arrived_at")
    bound = F.lit(cutoff).cast("timestamp_ntz")
    for batch in (lines.where(at < bound), lines.where(at >= bound)):
        merge_into_store(spark, store, batch)
    return read_totals(spark, store)


def pending_files(lines: DataFrame, journal: DataFrame) -> DataFrame:
    """Delivered files with no ``committed`` journal entry.

    Columns ``source_file, line_count, started_count``; journal entries naming files
    that were never delivered are ignored.
    """
    files = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("line_count"))
    committed = journal.where(F.col("status") == COMMITTED).select("source_file")
    started = journal.where(F.col("status") == STARTED).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("started_count")
    )
    return (
        files.join(committed, "source_file", "left_anti")
        .join(started, "source_file", "left")
        .select(
            "source_file",
            "line_count",
            F.coalesce("started_count", F.lit(0)).cast("bigint").alias("started_count"),
        )
    )


def read_journal(spark: SparkSession, journal_path: str) -> DataFrame:
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(journal_path)


def append_commits(spark: SparkSession, journal_path: str, files: DataFrame) -> None:
    """Append a ``committed`` entry per file under a new run id of the journal.

    Entry ids continue after the journal's largest id; the new rows are checkpointed
    before the append, so the write never reads the folder it extends.
    """
    journal = read_journal(spark, journal_path)
    first_entry = journal.select(F.coalesce(F.max("entry_id"), F.lit(0)) + 1).scalar()
    run_id = journal.select(F.coalesce(F.max("run_id"), F.lit(0)) + 1).scalar()
    entries = files.select("source_file").distinct().select(
        (first_entry + F.monotonically_increasing_id()).alias("entry_id"),
        run_id.alias("run_id"),
        "source_file",
        F.lit(COMMITTED).alias("status"),
        utc_wall_clock(F.current_timestamp()).alias("logged_at"),
    )
    entries.checkpoint(eager=True).write.mode("append").parquet(journal_path)


def resume_load(spark: SparkSession, lines: DataFrame, journal_path: str, store: str) -> DataFrame:
    """Load every delivered file not yet loaded, record the commits, return the totals.

    A file counts as loaded when the journal has a ``committed`` entry for it or a
    committed store version lists it. Running again after success changes nothing.
    """
    journal = read_journal(spark, journal_path)
    done = journal.where(F.col("status") == COMMITTED).select("source_file").unionByName(loaded_files(spark, store))
    delivered = lines.groupBy("source_file").agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    pending = delivered.join(done, "source_file", "left_anti").checkpoint(eager=True)
    first, last = pending.agg(F.min("first"), F.max("last")).first()
    if first is not None:
        # The Parquet scan skips what arrived outside the time of the pending files.
        in_time = lines.where(F.col("arrived_at").between(*[F.lit(t).cast("timestamp_ntz") for t in (first, last)]))
        merge_into_store(spark, store, in_time, pending)
    unjournaled = loaded_files(spark, store).join(
        journal.where(F.col("status") == COMMITTED).select("source_file"), "source_file", "left_anti"
    )
    unjournaled = unjournaled.checkpoint(eager=True)
    if not unjournaled.isEmpty():
        append_commits(spark, journal_path, unjournaled)
    return read_totals(spark, store)
