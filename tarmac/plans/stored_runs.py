"""Jobs over stored outputs of earlier runs (``kpi_lines``).

Earlier runs published their per-code KPIs (stage ``kpi``) and their joined name-KPI
tables (stage ``joined``) as tab-separated lines. These jobs rerun the later stages on
those stored lines, run by run, and track how each code's KPI moved between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.aggregates import collapse_ties
from tarmac.operators.joins import collapse_kpis, collapse_names


def _stage(values: DataFrame, stage: str) -> DataFrame:
    return values.where(F.col("stage") == stage)


def stored_join_stage(values: DataFrame, airlines_quoted: DataFrame, runs: DataFrame) -> DataFrame:
    """Rerun the join stage on each run's stored ``CODE<TAB>KPI`` lines.

    ``values`` are readable stored lines (``run_id, stage, key, kpi``), ``runs`` the
    rows whose distinct ``run_id`` define the runs. Per run, the KPI side keeps the
    greatest non-zero KPI per code (else ``0.0``); the name side keeps the greatest
    non-empty name per code (else ``""``). Every name-side code appears in every run,
    so the name side is repeated once per run; that product is the requested output.
    Columns ``run_id, iata_code, airline, kpi``.
    """
    kpis = collapse_kpis(_stage(values, "kpi").withColumnRenamed("key", "iata_code"), by=("run_id",))
    names = collapse_names(airlines_quoted)
    run_ids = runs.select(F.sort_array(F.collect_set("run_id"))).scalar()
    names_per_run = names.select(F.explode(run_ids).alias("run_id"), "iata_code", "airline")
    k = kpis.select("run_id", "iata_code", "kpi", F.lit(True).alias("_has_kpi"))
    joined = k.join(names_per_run, ["run_id", "iata_code"], "full")
    return joined.select(
        "run_id",
        "iata_code",
        F.coalesce("airline", F.lit("")).alias("airline"),
        F.when(F.col("_has_kpi").isNull(), F.lit(0.0)).otherwise(F.col("kpi")).alias("kpi"),
    )


def stored_sort_stage(values: DataFrame) -> DataFrame:
    """Rerun the final sort stage on each run's stored ``NAME<TAB>KPI`` lines.

    One row per run and distinct KPI (all NaN count as one value) with the least name;
    ordered by run, then KPI with NaN after +Infinity. Columns ``run_id, airline, kpi``.
    """
    joined = _stage(values, "joined").select("run_id", F.col("key").alias("airline"), "kpi")
    return collapse_ties(joined, by=("run_id",)).orderBy("run_id", "kpi", "airline")


def stored_run_kpi_drift(values: DataFrame) -> DataFrame:
    """Per code, how many runs stored a KPI for it and its finite range across runs.

    Columns ``key, runs, min_kpi, max_kpi``; Infinity and NaN are left out of the
    range, which is NULL when no finite value exists.
    """
    kpi = F.col("kpi")
    finite = F.when(~F.isnan(kpi) & (F.abs(kpi) != F.lit(float("inf"))), kpi)
    return (
        _stage(values, "kpi")
        .groupBy("key")
        .agg(F.count_distinct("run_id").alias("runs"), F.min(finite).alias("min_kpi"), F.max(finite).alias("max_kpi"))
    )
