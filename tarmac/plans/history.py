"""The ranking as it stood at the end of each delivery month.

Flights keep arriving for months after they were flown, so a ranking published earlier
differs from one computed today. Each flight is read once: totals per delivery month and
code are added up along the months, and a code's running totals stand for every month until
they change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.aggregates import TOTALS, carrier_totals, kpi_from_totals


def _month() -> F.Column:
    return F.trunc(F.col("arrived_at").cast("date"), "month")


def totals_history(flights: DataFrame, months: DataFrame) -> DataFrame:
    """Per month of ``months`` and code, the totals of all flights delivered by its end.

    ``months`` has ``as_of_month``, the first day of each month to report. Returns
    ``as_of_month, iata_code, total_delay, total_distance``; a code appears from the month
    of its first counted flight on.
    """
    monthly = carrier_totals(flights.withColumn("as_of_month", _month()), by=("as_of_month", "iata_code"))
    so_far = Window.partitionBy("iata_code").orderBy("as_of_month")
    running = monthly.select(
        "iata_code",
        F.col("as_of_month").alias("_from"),
        F.lead("as_of_month").over(so_far).alias("_until"),
        *[F.sum(c).over(so_far).alias(c) for c in TOTALS],
    )
    # One array of months, however many flights there are.
    running = running.withColumn("_months", months.agg(F.collect_set("as_of_month")).scalar())
    stands = F.filter("_months", lambda m: (m >= F.col("_from")) & (F.col("_until").isNull() | (m < F.col("_until"))))
    return running.select(F.explode(stands).alias("as_of_month"), "iata_code", *TOTALS)


def airline_ranking_history(lines: DataFrame, flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """The main ranking for each month in which any of ``lines`` was delivered.

    Returns ``as_of_month, airline, kpi, rank``; equal KPIs of a month share a rank.
    """
    months = lines.select(_month().alias("as_of_month")).distinct()
    kpis = kpi_from_totals(totals_history(flights, months), "infinity")
    ranked = kpis.join(airlines.select("iata_code", "airline"), "iata_code")
    in_month = Window.partitionBy("as_of_month").orderBy("kpi")
    return ranked.select("as_of_month", "airline", "kpi", F.rank().over(in_month).cast("int").alias("rank"))
