"""Row filters and projections over the typed flight table.

The delay KPI counts only *counted* flights: accepted, not cancelled, and with a
strictly positive arrival delay. The filter comes before any aggregation, so the
distance denominator covers delayed flights only; on-time flights never improve a
score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_operated() -> Column:
    """Not cancelled."""
    return ~F.col("cancelled")


def is_delayed() -> Column:
    """Arrived with a strictly positive delay."""
    return F.col("arrival_delay") > 0


def is_counted() -> Column:
    """Enters the delay KPI: operated and delayed."""
    return is_operated() & is_delayed()


def operated_flights(flights: DataFrame) -> DataFrame:
    """Flights that were not cancelled."""
    return flights.where(is_operated())


def delayed_flights(flights: DataFrame) -> DataFrame:
    """Flights with a strictly positive arrival delay, cancelled or not."""
    return flights.where(is_delayed())


def counted_flights(flights: DataFrame) -> DataFrame:
    """Flights that enter the delay KPI: operated and delayed."""
    return flights.where(is_counted())


def flight_measures(flights: DataFrame) -> DataFrame:
    """The grouping code and the two measures of counted flights."""
    return counted_flights(flights).select("line_id", "iata_code", "arrival_delay", "distance")
