"""Aggregations behind the delay KPI.

All sums are 64-bit and the KPI is a ratio of sums, divided once in double precision.
Every aggregation here is a plain ``groupBy().agg()``: Spark computes a partial
aggregate inside each scan task before the shuffle, so a carrier holding a large share
of all flights still sends one row per task, not one row per flight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import ratio
from tarmac.operators.filters import counted_flights, is_counted

TOTALS = ["total_delay", "total_distance"]


def _sums() -> list[Column]:
    return [
        F.sum(F.col("arrival_delay").cast("bigint")).alias("total_delay"),
        F.sum(F.col("distance").cast("bigint")).alias("total_distance"),
    ]


def carrier_totals(flights: DataFrame, by: Sequence[str] = ("iata_code",), with_count: bool = False) -> DataFrame:
    """Per group, the summed arrival delay and distance of counted flights.

    ``by`` defaults to the carrier code; any grouping columns of ``flights`` work
    (file, year, month, origin). ``with_count`` adds ``counted_flights``.
    """
    aggs = _sums()
    if with_count:
        aggs = [F.count(F.lit(1)).alias("counted_flights"), *aggs]
    return counted_flights(flights).groupBy(*by).agg(*aggs)


def merge_totals(*totals: DataFrame, by: Sequence[str] = ("iata_code",)) -> DataFrame:
    """Merge totals computed over separate batches; equal to totals over all batches."""
    if not totals:
        raise ValueError("merge_totals needs at least one table")
    stacked = totals[0].select(*by, *TOTALS)
    for t in totals[1:]:
        stacked = stacked.unionByName(t.select(*by, *TOTALS))
    return stacked.groupBy(*by).agg(
        F.sum("total_delay").alias("total_delay"), F.sum("total_distance").alias("total_distance")
    )


def kpi_from_totals(totals: DataFrame, on_zero: str = "infinity", keep_totals: bool = False) -> DataFrame:
    """Add ``kpi = total_delay / total_distance``; see :func:`ratio` for ``on_zero``."""
    out = totals.withColumn("kpi", ratio("total_delay", "total_distance", on_zero))
    return out if keep_totals else out.drop(*TOTALS)


def carrier_kpi(flights: DataFrame, on_zero: str = "infinity", by: Sequence[str] = ("iata_code",)) -> DataFrame:
    """Delay minutes per unit of distance per group over counted flights."""
    return kpi_from_totals(carrier_totals(flights, by), on_zero)


def flight_counts(flights: DataFrame, by: Sequence[str] = ("iata_code",)) -> DataFrame:
    """Per group, all, cancelled, operated and delayed (operated and late) flights."""
    return flights.groupBy(*by).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled")).alias("cancelled_flights"),
        F.count_if(~F.col("cancelled")).alias("operated_flights"),
        F.count_if(is_counted()).alias("delayed_flights"),
    )


def coalesce_by_key(df: DataFrame, key: str | Sequence[str], defaults: Mapping[str, object]) -> DataFrame:
    """One row per key: each column takes its greatest non-default value, else the default.

    A default value never wins over a real one, so a missing name (``""``) or a
    missing KPI (``0.0``) is filled only when no row of the key carries a value.
    Greatest means binary order for text and numeric order for doubles, with NaN
    above every number.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        *[
            F.coalesce(F.max(F.nullif(F.col(c), F.lit(d))), F.lit(d)).alias(c)
            for c, d in defaults.items()
        ]
    )


def collapse_ties(ranking: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep one airline per distinct KPI value (the least name in binary order).

    KPIs are compared unrounded; all NaN values form one group, as do +Infinity.
    ``by`` adds grouping columns, such as a run id.
    """
    return ranking.groupBy(*by, "kpi").agg(F.min("airline").alias("airline")).select(*by, "airline", "kpi")
