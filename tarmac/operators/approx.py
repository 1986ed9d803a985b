"""Estimates and previews of the delay figures.

* Distinct carrier codes use HyperLogLog++ (``approx_count_distinct``), a mergeable
  sketch of fixed size per task.
* The median delay per code uses ``percentile_approx``, whose mergeable quantile
  summary returns an actual delay value within a rank error of ``1/accuracy``.
* The KPI estimate is the exact ratio of sums: it already takes one scan with partial
  aggregation, and any sampling would risk losing rare codes that must be reported.
* The ranking preview samples flight lines (Bernoulli, per task, no shuffle); the
  sample is the feature, so its result is an estimate by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.aggregates import carrier_kpi
from tarmac.operators.filters import counted_flights


def approx_distinct_codes(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct exact codes: one row, ``distinct_codes`` (double)."""
    return flights.agg(F.approx_count_distinct("iata_code", rsd).cast("double").alias("distinct_codes"))


def approx_median_delay(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per code, the exact number of counted flights and an approximate median delay.

    The median is one of the code's delay values with rank error at most
    ``1/accuracy`` of the flight count.
    """
    return counted_flights(flights).groupBy("iata_code").agg(
        F.count(F.lit(1)).alias("counted_flights"),
        F.percentile_approx("arrival_delay", 0.5, accuracy).cast("int").alias("median_delay"),
    )


def approx_carrier_kpi(flights: DataFrame) -> DataFrame:
    """Per-code KPI estimate; computed exactly, which meets any relative error bound."""
    return carrier_kpi(flights, "infinity")


def sample_lines(lines: DataFrame, fraction: float, seed: int) -> DataFrame:
    """A Bernoulli sample of lines, drawn independently inside each task."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    return lines.sample(withReplacement=False, fraction=fraction, seed=seed)
