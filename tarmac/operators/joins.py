"""Joins of per-code KPIs with airline names.

Every join is a single-column equi-join on the exact carrier code, applied after
aggregation, so both sides hold one row per code (or per airline line) rather than
per flight. No broadcast is forced: the planner broadcasts a side only when its
estimated size is below ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution re-plans with measured sizes after the aggregation; beyond that bound the
join falls back to a shuffle join, which stays correct at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.aggregates import coalesce_by_key

NAME_MISSING = ""
KPI_MISSING = 0.0


def attach_names(kpis: DataFrame, airlines: DataFrame) -> DataFrame:
    """Inner join on the exact code: ``iata_code, airline, kpi``.

    Unmatched codes on either side vanish and a code listed k times gives k rows.
    """
    return kpis.join(airlines.select("iata_code", "airline"), "iata_code", "inner").select(
        "iata_code", "airline", "kpi"
    )


# Names of the temporary views the SQL ranking registers; specific enough not to
# replace views a user keeps in the same session.
KPI_VIEW = "delay_ranking_carrier_kpi"
AIRLINE_VIEW = "delay_ranking_airlines"

RANKING_JOIN_SQL = f"SELECT airline, kpi FROM {KPI_VIEW} JOIN {AIRLINE_VIEW} USING (iata_code)"
RANKING_ORDER_SQL = "ORDER BY kpi NULLS FIRST, airline"


def attach_names_sql(spark: SparkSession, kpis: DataFrame, airlines: DataFrame, ordered: bool = True) -> DataFrame:
    """Register the KPIs and the airlines as temporary views and join them in SQL.

    Returns ``airline, kpi``, ordered by KPI (NULL first) then airline unless
    ``ordered`` is false.
    """
    kpis.createOrReplaceTempView(KPI_VIEW)
    airlines.select("iata_code", "airline").createOrReplaceTempView(AIRLINE_VIEW)
    return spark.sql(f"{RANKING_JOIN_SQL} {RANKING_ORDER_SQL}" if ordered else RANKING_JOIN_SQL)


def stack_sources(kpis: DataFrame, airlines: DataFrame) -> DataFrame:
    """Union of the two join inputs, padded to one shape: ``iata_code, airline, kpi``.

    KPI rows get the name ``""`` and airline rows the KPI ``0.0``; duplicates stay.
    """
    left = kpis.select("iata_code", F.lit(NAME_MISSING).alias("airline"), F.col("kpi").cast("double").alias("kpi"))
    right = airlines.select("iata_code", "airline", F.lit(KPI_MISSING).alias("kpi"))
    return left.unionByName(right)


def collapse_names(airlines: DataFrame) -> DataFrame:
    """One name per code: the greatest non-empty name in binary order, else ``""``."""
    return coalesce_by_key(airlines.select("iata_code", "airline"), "iata_code", {"airline": NAME_MISSING})


def collapse_kpis(kpis: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One KPI per code: the greatest non-zero KPI (NaN above all numbers), else ``0.0``."""
    return coalesce_by_key(kpis.select(*by, "iata_code", "kpi"), [*by, "iata_code"], {"kpi": KPI_MISSING})


def attach_names_outer(kpis: DataFrame, names: DataFrame) -> DataFrame:
    """Full outer join of one-row-per-code KPIs and names: ``iata_code, airline, kpi``.

    A code without a name gets ``""``; a code without a KPI gets ``0.0``. Only a
    missing row is filled: a KPI that is itself NULL stays NULL.
    """
    k = kpis.select("iata_code", "kpi", F.lit(True).alias("_has_kpi"))
    joined = k.join(names.select("iata_code", "airline"), "iata_code", "full")
    return joined.select(
        "iata_code",
        F.coalesce("airline", F.lit(NAME_MISSING)).alias("airline"),
        F.when(F.col("_has_kpi").isNull(), F.lit(KPI_MISSING)).otherwise(F.col("kpi")).alias("kpi"),
    )
