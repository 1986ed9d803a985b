"""Data-quality and coverage reports around the delay ranking.

Each report explains a way the raw feed bends the ranking: rejected lines, repeated
lines, codes spelled several ways, codes without an airline row, airlines without a
delayed flight, zero distances, late deliveries. All are grouped aggregations with
partial aggregation before the shuffle, so a hot carrier or a repeated header line
costs one row per task, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.text import utc_instant
from tarmac.operators.aggregates import carrier_totals, flight_counts, kpi_from_totals
from tarmac.operators.filters import is_counted
from tarmac.sources.flights import DELAY_CAUSES
from tarmac.sources.airlines import exclude_keys

# Letters mapped by the ASCII-only upper-casing used to compare code spellings.
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def carrier_flight_counts(flights: DataFrame) -> DataFrame:
    """Per code, accepted, cancelled, operated and delayed flights behind its KPI."""
    return flight_counts(flights)


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Per delivered file and reason, rejected lines and their distinct texts."""
    return rejected.groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("line").alias("distinct_texts")
    )


def ingest_reconciliation(parsed: DataFrame) -> DataFrame:
    """Per delivered file: input lines, accepted, rejected and counted flights.

    ``parsed`` is the output of :func:`tarmac.sources.flights.parse_flight_lines`,
    which keeps every line, so ``lines = accepted + rejected`` by construction.
    """
    ok = F.col("reason").isNull()
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok & is_counted()).alias("counted"),
    )


def duplicate_flight_lines(lines: DataFrame) -> DataFrame:
    """Line texts delivered more than once: ``line, copies, files, first_line_id``.

    Texts are compared exactly. Nearly every line is unique, so hashes are counted first
    and only lines with a repeated hash are grouped by their text. A header repeated in
    every file is pre-aggregated in each task before the shuffle.
    """
    hashed = lines.withColumn("_hash", F.xxhash64("line"))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    return (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min("line_id").alias("first_line_id"),
        )
        .where(F.col("copies") >= 2)
    )


def duplicate_airline_codes(airlines: DataFrame) -> DataFrame:
    """Airline codes listed more than once: ``iata_code, row_count, names``."""
    return (
        airlines.groupBy("iata_code")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sort_array(F.collect_set("airline")).alias("names"))
        .where(F.col("row_count") >= 2)
    )


def normalized_code(c: str = "iata_code") -> F.Column:
    """Code with surrounding ASCII spaces removed and ASCII letters upper-cased."""
    return F.translate(F.trim(F.col(c), F.lit(" ")), ASCII_LOWER, ASCII_UPPER)


def code_spelling_variants(flights: DataFrame) -> DataFrame:
    """Normalized codes written in two or more exact spellings.

    Columns ``normalized, spellings, flights``. Flights are first counted per exact
    spelling (partial aggregation keeps a hot code cheap), then spellings are
    gathered per normalized code, which holds only a handful of them.
    """
    per_spelling = flights.groupBy(normalized_code().alias("normalized"), "iata_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_spelling.groupBy("normalized")
        .agg(
            F.sort_array(F.collect_list("iata_code")).alias("spellings"),
            F.sum("n").alias("flights"),
        )
        .where(F.size("spellings") >= 2)
    )


def unmatched_flight_codes(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Codes with counted flights but no airline row: ``iata_code, counted_flights, kpi``."""
    totals = carrier_totals(flights, with_count=True)
    kpis = kpi_from_totals(totals).select("iata_code", "counted_flights", "kpi")
    return kpis.join(airlines.select("iata_code"), "iata_code", "left_anti")


def airlines_without_delays(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airline codes with no counted flight: ``iata_code, names`` (distinct, sorted)."""
    # One row per code before the join, so that the busiest carrier doesn't fill a task.
    counted_codes = flights.where(is_counted()).groupBy("iata_code").agg(F.count("*").alias("counted_flights"))
    return (
        exclude_keys(airlines, "iata_code")
        .join(counted_codes, "iata_code", "left_anti")
        .groupBy("iata_code")
        .agg(F.sort_array(F.collect_set("airline")).alias("names"))
    )


def zero_distance_carriers(flights: DataFrame) -> DataFrame:
    """Codes whose counted flights sum to zero or negative distance."""
    return (
        carrier_totals(flights, with_count=True)
        .where(F.col("total_distance") <= 0)
        .select("iata_code", "counted_flights", "total_delay", "total_distance")
    )


def overall_delay_kpi(flights: DataFrame) -> DataFrame:
    """One row over all counted flights: ``counted_flights, total_delay, total_distance, kpi``."""
    totals = carrier_totals(flights, by=(), with_count=True)
    return kpi_from_totals(totals, keep_totals=True)


def origin_airport_kpi(flights: DataFrame) -> DataFrame:
    """The delay KPI per origin airport: ``origin, counted_flights, kpi``."""
    totals = carrier_totals(flights, by=("origin",), with_count=True)
    return kpi_from_totals(totals).select("origin", "counted_flights", "kpi")


def route_delay_kpi(flights: DataFrame) -> DataFrame:
    """The delay KPI per route: ``origin, dest, counted_flights, kpi``."""
    totals = carrier_totals(flights, by=("origin", "dest"), with_count=True)
    return kpi_from_totals(totals).select("origin", "dest", "counted_flights", "kpi")


def carrier_kpi_trend(flights: DataFrame) -> DataFrame:
    """Per carrier code and flight month, the KPI and its change from the code's
    previous month with counted flights.

    Columns ``iata_code, year, month, counted_flights, kpi, previous_kpi,
    kpi_change``. Months outside 1 to 12 and year 0 are left out. The window runs
    over the monthly totals, one row per code and month, never over flights.
    """
    dated = flights.where(F.col("month").between(1, 12) & (F.col("year") != 0))
    monthly = kpi_from_totals(carrier_totals(dated, by=("iata_code", "year", "month"), with_count=True))
    w = Window.partitionBy("iata_code").orderBy("year", "month")
    previous = F.lag("kpi").over(w)
    return monthly.select(
        "iata_code", "year", "month", "counted_flights", "kpi",
        previous.alias("previous_kpi"), (F.col("kpi") - previous).alias("kpi_change"),
    )


def cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Cancelled accepted flights per code and reason: ``iata_code, cancel_reason,
    cancelled_flights``; a missing reason is ``""``."""
    cancelled = flights.where(F.col("cancelled"))
    return cancelled.groupBy("iata_code", "cancel_reason").agg(F.count(F.lit(1)).alias("cancelled_flights"))


def delay_cause_minutes(flights: DataFrame, threshold: int = 15) -> DataFrame:
    """Per code, operated flights delayed by ``threshold`` minutes or more and the
    summed delay minutes by cause over them (64-bit): ``iata_code,
    late_flights, system_delay, security_delay, carrier_delay,
    late_aircraft_delay, weather_delay``. Invalid cause fields are left out of
    the sums; a cause that no flight of a code states is NULL."""
    late = flights.where(~F.col("cancelled") & (F.col("arrival_delay") >= threshold))
    return late.groupBy("iata_code").agg(
        F.count(F.lit(1)).alias("late_flights"),
        *[F.sum(F.col(name).cast("bigint")).alias(name) for name in DELAY_CAUSES],
    )


# Upper bounds (exclusive) of the arrival-delay bands, in minutes; the last band is open.
DELAY_BANDS = (("delay_1_14", 15), ("delay_15_59", 60), ("delay_60_179", 180))


def carrier_delay_distribution(flights: DataFrame) -> DataFrame:
    """Per code, counted flights by arrival-delay band: ``iata_code, counted_flights,
    delay_1_14, delay_15_59, delay_60_179, delay_180_plus``. Shows whether a KPI comes
    from many small delays or a few long ones."""
    delay = F.col("arrival_delay")
    bands, low = [], 1
    for name, high in DELAY_BANDS:
        bands.append(F.count_if((delay >= low) & (delay < high)).alias(name))
        low = high
    bands.append(F.count_if(delay >= low).alias("delay_180_plus"))
    return flights.where(is_counted()).groupBy("iata_code").agg(F.count(F.lit(1)).alias("counted_flights"), *bands)


def late_flight_lines(flights: DataFrame, min_months: int = 2) -> DataFrame:
    """Accepted flights delivered ``min_months`` or more calendar months after their
    flight month: ``line_id, source_file, year, month, arrived_at, months_late``.

    ``arrived_at`` is stored as UTC wall-clock time; calendar months are taken from
    that wall clock, and the output carries it as a timestamp instant.
    """
    # Years are any 32-bit integers, so months are counted in 64 bits.
    flight_month = F.col("year").cast("bigint") * 12 + F.col("month")
    months_late = F.year("arrived_at") * 12 + F.month("arrived_at") - flight_month
    return (
        flights.where(F.col("month").between(1, 12) & (F.col("year") != 0))
        .select(
            "line_id",
            "source_file",
            "year",
            "month",
            utc_instant("arrived_at").alias("arrived_at"),
            months_late.alias("months_late"),
        )
        .where(F.col("months_late") >= min_months)
        .withColumn("months_late", F.col("months_late").try_cast("int"))
    )
