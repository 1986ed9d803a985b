"""How far the data support the order of the ranking.

The days of a carrier are taken as independent units: a KPI is the less certain, the more
single days stray from it. The range of each KPI then says which ranks it allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.aggregates import carrier_totals, kpi_from_totals
from tarmac.operators.ordering import count_below
from tarmac.sources.flights import DAY, MONTH, YEAR, text_at

#: Standard errors on either side of a KPI that hold the true one in 95 of 100 cases.
ERRORS = 1.96


def kpi_ranges(flights: DataFrame) -> DataFrame:
    """Per code ``iata_code, kpi, kpi_low, kpi_high``; no range from one day or no distance.

    Flights are reduced to one row per code and day before the days are compared.
    """
    day = {"_year": text_at(YEAR), "_month": text_at(MONTH), "_day": text_at(DAY)}
    daily = carrier_totals(flights.withColumns(day), by=("iata_code", *day))
    all_days = Window.partitionBy("iata_code")
    totals = [F.sum(c).over(all_days).alias(f"_all_{c}") for c in ("total_delay", "total_distance")]
    daily = daily.select("*", *totals)
    strays = F.col("total_delay") - F.try_divide("_all_total_delay", "_all_total_distance") * F.col("total_distance")
    sums = daily.groupBy("iata_code").agg(
        F.sum("total_delay").alias("total_delay"),
        F.sum("total_distance").alias("total_distance"),
        F.count(F.lit(1)).alias("_days"),
        F.sum(strays * strays).alias("_strays"),
    )
    correction = F.try_divide(F.col("_days"), F.col("_days") - 1)
    error = ERRORS * F.try_divide(F.sqrt(correction * F.col("_strays")), F.abs("total_distance"))
    kpis = kpi_from_totals(sums, "infinity", keep_totals=True)
    return kpis.select("iata_code", "kpi", (F.col("kpi") - error).alias("kpi_low"), (F.col("kpi") + error).alias("kpi_high"))


def ranking_confidence(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airlines with the range of their KPI and the best and worst rank it allows.

    An airline can't rank before those whose range lies wholly below its own, nor after
    those whose range lies wholly above. Airlines without a range exclude nothing.
    """
    rows = kpi_ranges(flights).join(airlines.select("iata_code", "airline"), "iata_code")
    rows = count_below(rows, "kpi_high", "kpi_low", "_surely_better")
    rows = rows.select("*", (-F.col("kpi_low")).alias("_low"), (-F.col("kpi_high")).alias("_high"))
    rows = count_below(rows, "_low", "_high", "_surely_worse")
    every = rows.agg(F.count(F.lit(1))).scalar()
    return rows.select(
        "iata_code",
        "airline",
        "kpi",
        "kpi_low",
        "kpi_high",
        (F.col("_surely_better") + 1).alias("best_rank"),
        (every - F.col("_surely_worse")).alias("worst_rank"),
    )
