"""Reports that hold carriers against what is usual on the routes they fly.

Both reduce flights to one row per carrier and route before anything is compared, so no
single flight passes a shuffle, however busy a carrier or route is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.filters import counted_flights, is_operated
from tarmac.sources.flights import ACTUAL_MINUTES, SCHEDULED_MINUTES, number_at

ROUTE = ["origin", "dest"]


def route_adjusted_delay(flights: DataFrame) -> DataFrame:
    """Per code, the delay of counted flights against all carriers' delay on their routes.

    A route's norm is the mean delay of its counted flights. ``expected_delay`` sums the
    norms over a carrier's flights and ``score`` is its own delay divided by that: 1 is
    average, and a carrier alone on all its routes scores 1.
    """
    sums = [F.count(F.lit(1)).alias("_flights"), F.sum(F.col("arrival_delay").cast("bigint")).alias("_delay")]
    by_route = counted_flights(flights).groupBy("iata_code", *ROUTE).agg(*sums)
    route = Window.partitionBy(*ROUTE)
    expected = F.col("_flights") * F.sum("_delay").over(route) / F.sum("_flights").over(route)
    totals = by_route.withColumn("_expected", expected).groupBy("iata_code")
    totals = totals.agg(F.sum("_delay").alias("total_delay"), F.sum("_expected").alias("expected_delay"))
    return totals.withColumn("score", F.col("total_delay") / F.col("expected_delay"))


def route_adjusted_airline_ranking(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airlines by :func:`route_adjusted_delay`, lowest score first.

    Returns ``iata_code, airline, total_delay, expected_delay, score``. Equal scores are
    ordered by airline and code.
    """
    named = route_adjusted_delay(flights).join(airlines.select("iata_code", "airline"), "iata_code")
    columns = ["iata_code", "airline", "total_delay", "expected_delay", "score"]
    return named.select(*columns).orderBy("score", "airline", "iata_code")


def schedule_padding(flights: DataFrame) -> DataFrame:
    """Per code and year, how many minutes its schedule has to spare on average.

    A route needs the median of the actual minutes of all its flights, over all carriers and
    years. Flights without a positive scheduled and actual duration are left out. Returns
    ``iata_code, year, flights, padding``; below 0 a schedule is too tight.
    """
    timed = flights.where(is_operated()).select(
        "iata_code",
        "year",
        *ROUTE,
        number_at(SCHEDULED_MINUTES).cast("bigint").alias("_scheduled"),
        number_at(ACTUAL_MINUTES).alias("_actual"),
    )
    timed = timed.where("_scheduled > 0 AND _actual > 0")
    # The exact median counts equal durations, so a route sends few values from each task.
    needs = timed.groupBy(*ROUTE).agg(F.median("_actual").alias("_need"))
    planned = timed.groupBy("iata_code", "year", *ROUTE).agg(
        F.count(F.lit(1)).alias("_flights"), F.sum("_scheduled").alias("_planned")
    )
    spare = F.col("_planned") - F.col("_flights") * F.col("_need")
    return planned.join(needs, ROUTE).groupBy("iata_code", "year").agg(
        F.sum("_flights").alias("flights"), (F.sum(spare) / F.sum("_flights")).alias("padding")
    )
