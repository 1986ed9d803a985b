"""The three-stage ranking, published as text tables, and safe to rerun after a stop.

Stages, each published as one headerless tab-separated file in its own folder:

1. ``kpi/``: ``CODE<TAB>KPI`` per carrier code, in code order.
2. ``joined/``: ``NAME<TAB>KPI`` per code after a full outer join with one name per
   code (missing name ``""``, missing KPI ``0.0``), in code order. This stage reads
   stage 1's published table.
3. ``final/``: ``NAME<TAB>KPI`` with one airline (the least name) per distinct KPI,
   in KPI order. This stage reads stage 2's published table, so a name holding a
   tab, which cannot be read back, is lost here.

Each stage is committed by appending a row to ``_manifest`` after its folder is
complete. The row names the run and the exact files the stage wrote (path and size).
A rerun with the same ``run_id`` keeps a stage only if its manifest row exists and the
folder still holds exactly those files, and if every earlier stage was kept too.
Anything else (a folder from another run, a partial folder, extra or missing files)
is stale and is rewritten. A fresh ``run_id`` rewrites all three folders, which
removes every earlier output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.aggregates import carrier_kpi, collapse_ties
from tarmac.operators.joins import attach_names_outer, collapse_kpis, collapse_names
from tarmac.operators.ordering import order_by_kpi
from tarmac.sources.kpi_lines import read_kpi_table
from tarmac.sources.sinks import write_kpi_table

STAGES = ("kpi", "joined", "final")
MANIFEST = "_manifest"
MANIFEST_SCHEMA = "run_id STRING, stage STRING, files ARRAY<STRUCT<path: STRING, size: BIGINT>>, committed_at TIMESTAMP"


def stage_path(out_dir: str, stage: str) -> str:
    return f"{out_dir.rstrip('/')}/{stage}"


def _listing(spark: SparkSession, path: str) -> list[tuple[str, int]] | None:
    """Data files of a folder as sorted ``(path, size)`` pairs; None if it is missing.

    Only file metadata is read (the binary-file source prunes the content column).
    """
    try:
        rows = spark.read.format("binaryFile").load(path).select("path", "length").collect()
    except AnalysisException:
        return None
    return sorted((r["path"], int(r["length"])) for r in rows)


def _committed(spark: SparkSession, out_dir: str, run_id: str) -> dict[str, list[tuple[str, int]]]:
    """The latest manifest entry per stage for ``run_id``."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{out_dir.rstrip('/')}/{MANIFEST}")
        rows = (
            manifest.where(F.col("run_id") == run_id)
            .groupBy("stage")
            .agg(F.max_by("files", "committed_at").alias("files"))
            .collect()
        )
    except AnalysisException:
        return {}
    return {r["stage"]: sorted((f["path"], int(f["size"])) for f in r["files"]) for r in rows}


def _commit(spark: SparkSession, out_dir: str, run_id: str, stage: str) -> None:
    """Append the manifest row of a finished stage: its run and its files.

    The listing is aggregated and written in one job; it never reaches the driver.
    """
    files = spark.read.format("binaryFile").load(stage_path(out_dir, stage)).select(
        F.struct(F.col("path"), F.col("length").alias("size")).alias("file")
    )
    (
        files.agg(F.sort_array(F.collect_list("file")).alias("files"))
        .select(
            F.lit(run_id).alias("run_id"),
            F.lit(stage).alias("stage"),
            "files",
            F.current_timestamp().alias("committed_at"),
        )
        .write.mode("append")
        .parquet(f"{out_dir.rstrip('/')}/{MANIFEST}")
    )


def stage_status(spark: SparkSession, out_dir: str, run_id: str) -> dict[str, str]:
    """``complete`` or ``stale`` per stage, as a rerun of ``run_id`` would judge it."""
    committed = _committed(spark, out_dir, run_id)
    if not committed:
        return {stage: "stale" for stage in STAGES}
    status, upstream_ok = {}, True
    for stage in STAGES:
        listing = _listing(spark, stage_path(out_dir, stage)) if upstream_ok and stage in committed else None
        ok = listing is not None and listing == committed[stage]
        status[stage] = "complete" if ok else "stale"
        upstream_ok = ok
    return status


def _empty_stage(spark: SparkSession, out_dir: str, stage: str) -> None:
    """Publish a stage without rows, so that no earlier run's table is read for this one's."""
    spark.createDataFrame([], "value STRING").write.mode("overwrite").text(stage_path(out_dir, stage))


def write_kpi_stage(flights: DataFrame, out_dir: str) -> None:
    """Stage 1: KPI per exact code (+Infinity on a zero distance), in code order."""
    write_kpi_table(carrier_kpi(flights, "infinity"), stage_path(out_dir, "kpi"), key="iata_code")


def write_joined_stage(spark: SparkSession, airlines_quoted: DataFrame, out_dir: str) -> None:
    """Stage 2: stage 1's table joined with one name per code, in code order."""
    kpis = collapse_kpis(read_kpi_table(spark, stage_path(out_dir, "kpi")).withColumnRenamed("key", "iata_code"))
    joined = attach_names_outer(kpis, collapse_names(airlines_quoted))
    write_kpi_table(joined, stage_path(out_dir, "joined"), key="airline", order_by=["iata_code"])


def write_final_stage(spark: SparkSession, out_dir: str) -> None:
    """Stage 3: one airline per distinct KPI of stage 2's table, in KPI order."""
    joined = read_kpi_table(spark, stage_path(out_dir, "joined")).withColumnRenamed("key", "airline")
    final = collapse_ties(joined.select("airline", "kpi"))
    write_kpi_table(final, stage_path(out_dir, "final"), key="airline", order_by=["kpi", "airline"])


def publish_staged_ranking(
    spark: SparkSession,
    flights: DataFrame,
    airlines_quoted: DataFrame,
    out_dir: str,
    run_id: str,
    until: str = "final",
) -> DataFrame | None:
    """Publish (or finish publishing) the stages up to ``until``; return the final ranking.

    Complete stages of the same ``run_id`` are kept; stale or partial ones are
    rewritten, and every stage after a rewritten one is rewritten too. Those are emptied
    first, so that a stop in between leaves no older ranking behind. A ``run_id`` stands for
    one set of inputs: with others, use another. The result is
    ``airline, kpi`` read back from the published final table, in KPI order (or None
    when ``until`` stops before the final stage).
    """
    writers = {
        "kpi": lambda: write_kpi_stage(flights, out_dir),
        "joined": lambda: write_joined_stage(spark, airlines_quoted, out_dir),
        "final": lambda: write_final_stage(spark, out_dir),
    }
    status = stage_status(spark, out_dir, run_id)
    first_stale = next((i for i, stage in enumerate(STAGES) if status[stage] != "complete"), len(STAGES))
    for stage in STAGES[first_stale + 1 :]:
        _empty_stage(spark, out_dir, stage)
    for stage in STAGES[: STAGES.index(until) + 1]:
        if status[stage] != "complete":
            writers[stage]()
            _commit(spark, out_dir, run_id, stage)
            status = {s: ("stale" if STAGES.index(s) > STAGES.index(stage) else st) for s, st in status.items()}
    return read_final_ranking(spark, out_dir) if until == "final" else None


def read_final_ranking(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published final stage as ``airline, kpi`` in KPI order."""
    final = read_kpi_table(spark, stage_path(out_dir, "final")).withColumnRenamed("key", "airline")
    return order_by_kpi(final)
