"""Positional parser for raw flight lines.

A delivered flight line is comma-separated. Fields are found by position only: the
line is split at every comma (quotes protect nothing), trailing empty fields are
dropped, and then every double quote is deleted from each field. A line is accepted
when it has at least 25 fields and its year, distance and arrival delay are empty
(read as 0) or plain signed 32-bit integers. Everything else is set aside with a
reason, never dropped silently and never failing the job.

The parse is made of built-in expressions only, so no row leaves the JVM. The split
and the three number reads that decide acceptance are bound once per line; the
cheap text fields are plain projections that the optimizer prunes when unused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import (
    INTEGER_PATTERN,
    bind_columns,
    flag_to_boolean,
    int_or_null,
    split_fields,
    split_keep_trailing,
    split_pattern,
    strip_quotes,
    unquoted_fields,
)

# 0-based positions of the fields the jobs read in a delivered flight line.
YEAR = 0
MONTH = 1
DAY = 2
AIRLINE = 4
FLIGHT_NUMBER = 5
ORIGIN = 7
DEST = 8
SCHEDULED_DEPARTURE = 9
DEPARTURE_DELAY = 11
TAXI_OUT = 12
SCHEDULED_MINUTES = 14
ACTUAL_MINUTES = 15
DISTANCE = 17
SCHEDULED_ARRIVAL = 20
ARRIVAL_DELAY = 22
CANCELLED = 24
CANCEL_REASON = 25
# Delay minutes by cause, filled when the arrival delay is 15 minutes or more.
DELAY_CAUSES = {
    "system_delay": 26,
    "security_delay": 27,
    "carrier_delay": 28,
    "late_aircraft_delay": 29,
    "weather_delay": 30,
}

# A flight line needs this many fields once trailing empty ones are dropped.
MIN_FIELDS = 25

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"

FLIGHT_COLUMNS = ["line_id", "year", "iata_code", "distance", "arrival_delay", "cancelled"]


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and keep all of them, with ``reason`` NULL for accepted lines.

    Output columns: the input columns, then ``long_enough`` (at least 25 fields),
    ``year, month, iata_code, origin, dest, distance, arrival_delay, cancelled_text,
    cancelled, reason, cancel_reason`` (``""`` when absent), the minutes of each of
    :data:`DELAY_CAUSES` (NULL when absent or invalid), and ``fields``, the split line for
    :func:`text_at` and :func:`number_at`. Columns a query does not use are pruned by the
    optimizer.

    The line is split once into at most 26 pieces, keeping trailing empty fields,
    which leaves fields 0 to 24 unchanged. A line whose field 24 is non-empty has at
    least 25 fields; only the other lines need the exact count with trailing empty
    fields dropped.
    """
    raw = F.col("_raw")
    with_raw = bind_columns(lines, _raw=split_keep_trailing("line", ",", pieces=MIN_FIELDS + 1))
    exact_count = F.size(split_fields("line", ","))
    long_enough = F.when(F.get(raw, CANCELLED) != "", F.lit(True)).otherwise(exact_count >= MIN_FIELDS)

    def value(index: int) -> Column:
        present = F.when(F.col("long_enough"), F.lit(True)).otherwise(F.lit(index) < exact_count)
        return F.when(present, strip_quotes(F.get(raw, index)))

    checked = bind_columns(with_raw, long_enough=long_enough)
    # The three number reads decide acceptance and are also output: bind them once.
    # Text fields and the month stay plain projections, pruned when unused.
    typed = bind_columns(
        checked,
        year=int_or_null(value(YEAR)),
        distance=int_or_null(value(DISTANCE)),
        arrival_delay=int_or_null(value(ARRIVAL_DELAY)),
    )
    reason = F.when(~F.col("long_enough"), F.lit(TOO_FEW_FIELDS)).when(
        F.col("year").isNull() | F.col("distance").isNull() | F.col("arrival_delay").isNull(), F.lit(BAD_NUMBER)
    )
    cancelled_text = value(CANCELLED)
    return typed.select(
        *lines.columns,
        "long_enough",
        "year",
        int_or_null(value(MONTH)).alias("month"),
        value(AIRLINE).alias("iata_code"),
        value(ORIGIN).alias("origin"),
        value(DEST).alias("dest"),
        "distance",
        "arrival_delay",
        cancelled_text.alias("cancelled_text"),
        flag_to_boolean(cancelled_text).alias("cancelled"),
        reason.alias("reason"),
        F.coalesce(strip_quotes(_field_at(raw, CANCEL_REASON)), F.lit("")).alias("cancel_reason"),
        *[int_or_null(strip_quotes(_field_at(raw, i))).alias(name) for name, i in DELAY_CAUSES.items()],
        raw.alias("fields"),
    )


def _field_at(fields: Column, index: int) -> Column:
    """A field of a line split into its first 25 fields and the rest of its text."""
    if index < MIN_FIELDS:
        return F.get(fields, index)
    rest = F.rtrim(F.get(fields, MIN_FIELDS), F.lit(","))
    return F.get(F.split(rest, split_pattern(",")), index - MIN_FIELDS)


def text_at(index: int) -> Column:
    """The text of a field of accepted flights without double quotes, NULL when absent."""
    return strip_quotes(_field_at(F.col("fields"), index))


def number_at(index: int) -> Column:
    """The integer in a field of accepted flights, NULL when absent, empty or invalid."""
    # Names the text once: every further mention could cut it out of the line again.
    return F.regexp_extract(text_at(index), INTEGER_PATTERN, 0).try_cast("int")


def accepted_flights(parsed: DataFrame) -> DataFrame:
    """Accepted lines of :func:`parse_flight_lines`, with every parsed column kept.

    An accepted line has at least 25 fields, so its code is never NULL; saying so
    lets every plan over accepted flights start with the same filter, and Spark
    then reuses one shuffle where a job combines several rankings.
    """
    return parsed.where(F.col("reason").isNull() & F.col("iata_code").isNotNull())


def ingest_flights(lines: DataFrame) -> DataFrame:
    """Typed flight table: ``line_id, year, iata_code, distance, arrival_delay, cancelled``."""
    return accepted_flights(parse_flight_lines(lines)).select(*FLIGHT_COLUMNS)


def rejected_flight_lines(lines: DataFrame) -> DataFrame:
    """Lines the parser refuses: ``line_id, source_file, line, reason``.

    ``too_few_fields`` is checked first, then ``bad_number``. Together with
    :func:`ingest_flights` every input line lands in exactly one output.
    """
    return (
        parse_flight_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "source_file", "line", "reason")
    )


def flight_line_fields(lines: DataFrame) -> DataFrame:
    """Every line split into its positional fields, quotes untouched."""
    f = split_fields("line", ",")
    return lines.select("line_id", f.alias("fields")).withColumn("field_count", F.size("fields"))


def flight_line_fields_unquoted(lines: DataFrame) -> DataFrame:
    """Every line split into fields, then double quotes deleted inside each field."""
    f = unquoted_fields(split_fields("line", ","))
    return lines.select("line_id", f.alias("fields")).withColumn("field_count", F.size("fields"))


def flight_number_fields(lines: DataFrame) -> DataFrame:
    """Year, distance and arrival delay of every line as 32-bit integers, NULL when invalid
    or missing."""
    parsed = parse_flight_lines(lines)
    return parsed.select("line_id", "year", "distance", "arrival_delay")


def flight_cancel_flags(lines: DataFrame) -> DataFrame:
    """The cancelled flag of every line with at least 25 fields: its text and its meaning."""
    parsed = parse_flight_lines(lines)
    return parsed.where(F.col("long_enough")).select(
        "line_id", F.col("cancelled_text").alias("flag_text"), "cancelled"
    )
