"""Readers for the raw input tables and for plain text files.

The raw inputs are stored as they arrive, one row per text line:

* ``flight_lines``: ``line_id, source_file, arrived_at, line`` (the largest table)
* ``airline_lines``: ``line_id, line``
* ``kpi_lines``: ``line_id, run_id, stage, line`` (stored outputs of earlier runs)
* ``load_log``: ``entry_id, run_id, source_file, status, logged_at`` (ingest journal)

Every reader returns a lazy DataFrame; column pruning and predicate pushdown reach the
Parquet scan because nothing here forces a projection of all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FLIGHT_LINES_SCHEMA = "line_id BIGINT, source_file STRING, arrived_at TIMESTAMP_NTZ, line STRING"
AIRLINE_LINES_SCHEMA = "line_id BIGINT, line STRING"
KPI_LINES_SCHEMA = "line_id BIGINT, run_id BIGINT, stage STRING, line STRING"
LOAD_LOG_SCHEMA = "entry_id BIGINT, run_id BIGINT, source_file STRING, status STRING, logged_at TIMESTAMP_NTZ"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_lines")


def airline_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airline_lines")


def kpi_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kpi_lines")


def load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_log")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, folder or glob as one row per line: ``line_id, source_file, line``.

    This is the entry for raw CSV files that have not been loaded into a table. Every
    parser takes its rows. Lines carry no position, so ``line_id`` is NULL.
    """
    return spark.read.text(path).select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("value").alias("line"),
    )
